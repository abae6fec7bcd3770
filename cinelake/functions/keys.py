"""Composite keys: ``movieid-reviewid`` in the review store and ``topic-partition`` in the offset store."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_review_key(
    movieid: Column | str, reviewid: Column | str, reverse_movieid: bool = False
) -> Column:
    """Build a review row key. Reversing the movie ID spreads sequential IDs across a key-sorted store."""
    return F.concat_ws(
        "-", F.reverse(movieid) if reverse_movieid else movieid, reviewid
    )


def extract_movieid_from_key(row_key: Column | str) -> Column:
    """Extract the movie ID before a row key's first hyphen, or the whole key if it has no hyphen."""
    return F.substring_index(row_key, "-", 1)


def reviewid_of_key(row_key: Column | str) -> Column:
    """Extract the review ID after a row key's first hyphen, or null if it has no hyphen."""
    return F.get(F.split(row_key, "-", 2), 1)


def ledger_key(topic: Column | str, partition: Column | str) -> Column:
    """Build the key used to store a partition's next offset."""
    return F.concat_ws("-", topic, partition)


def topic_of_key(key: Column | str) -> Column:
    """Extract the topic from an offset key, or null if the key is malformed. Topics may contain hyphens."""
    return _extract_offset_key_part(key, 1)


def partition_of_key(key: Column | str) -> Column:
    """Extract the partition from an offset key, or null if the key is malformed."""
    return _extract_offset_key_part(key, 2).cast("int")


def usable_offset(text: Column | str) -> Column:
    """Parse a saved offset as a bigint, returning null unless it consists of 1 to 18 digits."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]{1,18}\z")).cast("bigint")


def _extract_offset_key_part(key: Column | str, group: int) -> Column:
    return F.get(
        F.regexp_extract_all(key, F.lit(r"(?s)\A(.*)-([0-9]{1,9})\z"), group), 0
    )
