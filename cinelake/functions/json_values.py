"""Strict JSON parsing and conversion between JSON values and Spark types."""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.functions.times import (
    date_from_days,
    timestamp_from_millis,
    to_local_timestamp,
    local_timestamp_to_millis,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}

# From the end of the last match, skip strings, integers and punctuation, then capture a number Spark would reformat.
_NEXT_FLOAT_PATTERN = (
    r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,\]}])"
)
_ANY_FLOAT_PATTERN = r"[0-9](?:[.eE]|(?<=-0))[-+eE0-9]*+\s*+[,\]}]"


def quote_floats(text: Column | str, marker: str = "") -> Column:
    """Quote each JSON number that has a fraction or exponent, inserting ``marker`` after the opening quote.

    Spark parses such numbers as doubles, which would turn ``1.50`` into ``1.5`` and lose precision.
    Malformed JSON remains malformed.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.rlike(_ANY_FLOAT_PATTERN),
        F.regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{marker}$2"'),
    ).otherwise(text)


def extract_nested_json(text: Column | str, *path: str) -> Column:
    """Extract the object at a field path as a JSON string, preserving numeric literals exactly."""
    marker, schema = uuid.uuid4().hex, "string"
    for name in reversed(path):
        schema = f"struct<{name}: {schema}>"
    nested_json = reduce(getitem, path, F.from_json(quote_floats(text, marker), schema))
    return F.regexp_replace(nested_json, f'"{marker}([^"]*)"', "$1")


def parse_strict_json_object(text: Column | str, schema: str) -> Column:
    """Parse exactly one JSON object into a struct, returning null for any other input.

    ``from_json`` alone ignores trailing content and returns partial results for malformed objects, so the text
    is wrapped with a sentinel field that the parser reaches only if nothing is missing or left over. A field
    with a type mismatch becomes null without invalidating the object. Distinguishing that from malformed JSON
    requires a second parse, which runs only on the few records flagged as corrupt.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit('],"end":true}'))
    parsed = F.from_json(
        wrapped,
        f"values array<struct<{schema}>>, end boolean, trouble string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        is_well_formed = (
            result["trouble"].isNull() | F.try_parse_json(result["trouble"]).isNotNull()
        )
        return F.when(
            result["end"] & (F.size(result["values"]) == 1) & is_well_formed,
            result["values"][0],
        )

    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def plain_name(name: str) -> str:
    """Lowercase a column name and remove underscores so that ``author_name`` matches ``authorName``."""
    return name.lower().replace("_", "")


def normalize_field_names(fields: Column | str) -> Column:
    """Return a map's keys in order, normalized with the same rules as :func:`plain_name`."""
    return F.transform(
        F.map_keys(fields), lambda key: F.replace(F.lower(key), F.lit("_"))
    )


def get_field_text(names: Column | str, values: Column | str, column: str) -> Column:
    """Return the value of the first field matching ``column`` by normalized name, or null if there is none."""
    return _get_first_value_by_name(names, values, F.lit(plain_name(column)))


def get_field_texts(names: str, values: str, columns: Sequence[str]) -> Column:
    """Return an array starting with each column's :func:`get_field_text`, skipping lookups if fields are in order."""
    expected_names = F.split(F.lit(",".join(map(plain_name, columns))), ",")
    matched_values = F.transform(
        expected_names, lambda name: _get_first_value_by_name(names, values, name)
    )
    return F.when(
        F.slice(names, 1, len(columns)) == expected_names, F.col(values)
    ).otherwise(matched_values)


def decode_json_value(text: Column, data_type: str) -> Column:
    """Convert a quoted or unquoted JSON value to a Spark type, returning null on failure.

    Dates are encoded as epoch days and timestamps as epoch milliseconds. ``timestamp_ntz`` is local wall-clock time.
    """
    if data_type == "string":
        return text
    if data_type == "date":
        return date_from_days(text.try_cast("int"))
    if data_type == "timestamp":
        return timestamp_from_millis(text.try_cast("bigint"))
    if data_type == "timestamp_ntz":
        return to_local_timestamp(decode_json_value(text, "timestamp"))
    if data_type == "double":
        number = F.regexp_substr(text, F.lit(r"\A[-+.0-9eE\s]+\z")).try_cast("double")
        return F.when(F.abs(number) < float("inf"), number)
    return text.try_cast(data_type)


def encode_json_value(value: Column, data_type: str) -> Column:
    """Encode a column value for JSON, inverting :func:`decode_json_value`. NaN and infinity become null."""
    if data_type == "date":
        return F.unix_date(value)
    if data_type == "timestamp":
        return F.unix_millis(value)
    if data_type == "timestamp_ntz":
        return local_timestamp_to_millis(value)
    if data_type == "double":
        return F.when(F.abs(value) < float("inf"), value)
    return value


def _get_first_value_by_name(
    names: Column | str, values: Column | str, name: Column
) -> Column:
    return F.get(values, F.array_position(names, name).cast("int") - 1)
