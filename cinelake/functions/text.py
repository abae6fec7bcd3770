"""Column expressions for text decoding, length calculation and tokenization."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The main Han block is listed first because a range check is faster than a Unicode script lookup.
HAN = r"[一-鿿\p{IsHan}]"
OTHER_ALPHANUMERIC = rf"[[^{HAN}]&&[\p{{L}}\p{{Nd}}]]"

_SPACE_AND_CONTROL_CHARS = "".join(map(chr, range(0x21)))


def escape_regex(text: str) -> str:
    """Escape text so that Spark's regex functions match it literally."""
    return re.escape(text)


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units. A surrogate pair, such as an emoji, counts as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def strip_blanks(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters, including line breaks."""
    return F.btrim(text, F.lit(_SPACE_AND_CONTROL_CHARS))


def has_content(text: Column | str) -> Column:
    """Check whether the text contains anything besides spaces and control characters."""
    return F.rlike(text, F.lit(r"[^\x00-\x20]"))


def is_han_word(text: Column | str) -> Column:
    """Check whether the text consists only of Han characters."""
    return F.rlike(text, F.lit(rf"\A{HAN}++\z"))


def extract_script_runs(text: Column | str) -> Column:
    """Extract lowercased runs of at least two Han characters or at least two other alphanumeric characters."""
    return _extract_lowercase_matches(
        text, rf"({HAN}{{2,}}+|{OTHER_ALPHANUMERIC}{{2,}}+)"
    )


def pair_terms(text: Column | str) -> Column:
    """Tokenize text without a dictionary into overlapping Han character bigrams and whole words in other scripts.

    The lookahead captures a term, while the match itself consumes one Han character or one word.
    """
    word_pattern = rf"{OTHER_ALPHANUMERIC}{{2,}}+"
    return _extract_lowercase_matches(
        text, rf"(?=({HAN}{HAN}|{word_pattern}))(?:{HAN}|{word_pattern})"
    )


def _extract_lowercase_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 1)
