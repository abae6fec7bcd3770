"""Parse long reviews from the crawler's raw output.

The crawler ends each review with a delimiter. Each frame has the form ``<URL prefix><review id>/:::<body>``. The
movie id comes from the file path, which is prepended to each frame as a header in topic messages. Parsing is
stateless and never fails: an invalid frame gets a rejection ``reason``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.keys import (
    extract_movieid_from_key,
    build_review_key,
    reviewid_of_key,
)
from cinelake.functions.text import (
    decode_utf8,
    has_content,
    escape_regex,
    strip_blanks,
    utf16_length,
)
from cinelake.operators.files import split_file_contents
from cinelake.workspace import repartition_small_input

# These columns identify a frame in the topic and order the deliveries of a review from oldest to newest.
TOPIC_ORDER = ("msg_partition", "msg_offset", "pos")

_MOVIEID_PATTERN = "[0-9]{5,}"


@dataclass(frozen=True)
class ReviewFormat:
    """The crawler's output format. Topic frames of up to ``min_units`` UTF-16 code units are rejected as noise."""

    delimiter: str = "---==---"
    url_prefix: str = "https://film.example.com/review/"
    separator: str = ":::"
    folder: str = "/reviews/"
    min_units: int = 90


CRAWLER_FORMAT = ReviewFormat()


def drop_empty_values(messages: DataFrame) -> DataFrame:
    """Drop the messages whose value is null or empty."""
    return messages.filter(F.length("msg_value") > 0)


def parse_message_frames(
    messages: DataFrame, review_format: ReviewFormat = CRAWLER_FORMAT
) -> DataFrame:
    """Return one row per non-blank frame, with its length (``units``), parsed fields and any rejection ``reason``."""
    raw_frames = F.split(
        decode_utf8(F.col("msg_value")), escape_regex(review_format.delimiter)
    )
    frames_df = repartition_small_input(drop_empty_values(messages)).select(
        "msg_partition",
        "msg_offset",
        "msg_time",
        F.posexplode(raw_frames).alias("pos", "frame"),
    )
    header = F.substring_index("frame", review_format.url_prefix, 1)
    movieid = F.regexp_extract(
        header, f"(?s){escape_regex(review_format.folder)}.*?({_MOVIEID_PATTERN})", 1
    )
    with_length_df = frames_df.withColumn("units", utf16_length("frame"))
    return _with_fields(
        with_length_df,
        review_format,
        movieid,
        too_short=F.col("units") <= review_format.min_units,
    )


def split_review_files(
    files: DataFrame, review_format: ReviewFormat = CRAWLER_FORMAT
) -> DataFrame:
    """Split the files in review folders into non-blank frames, as ``path, modified_time, pos, frame``."""
    frames_df = split_file_contents(
        files.filter(F.col("path").contains(review_format.folder)),
        review_format.delimiter,
    )
    return frames_df.filter(has_content("piece")).withColumnRenamed("piece", "frame")


def parse_file_frames(
    files: DataFrame, review_format: ReviewFormat = CRAWLER_FORMAT
) -> DataFrame:
    """Like :func:`parse_message_frames`, for files. File frames have no header, so no minimum length applies."""
    movieid = F.regexp_extract(F.substring_index("path", "/", -1), _MOVIEID_PATTERN, 0)
    return _with_fields(
        split_review_files(files, review_format),
        review_format,
        movieid,
        too_short=F.lit(False),
    )


def get_valid_frames(frames: DataFrame) -> DataFrame:
    """Return the frames that are valid reviews, with their ``row_key`` in the review store."""
    valid_df = frames.filter(F.col("reason").isNull()).drop("frame", "units", "reason")
    return valid_df.withColumn("row_key", build_review_key("movieid", "reviewid"))


def get_rejected_frames(frames: DataFrame, source_cols: Sequence[str]) -> DataFrame:
    """Return the rejected frames, preceded by the ``source_cols`` that identify where they came from.

    Rejections are rare, so the output is rebalanced to avoid writing one small file per task.
    """
    rejected_df = frames.filter(F.col("reason").isNotNull())
    return rejected_df.select(
        *source_cols, "reason", utf16_length("frame").alias("units"), "frame"
    ).hint("rebalance")


def extract_message_reviews(
    messages: DataFrame, review_format: ReviewFormat = CRAWLER_FORMAT
) -> DataFrame:
    """Extract the reviews from a topic's messages, including duplicates."""
    return get_valid_frames(parse_message_frames(messages, review_format))


def split_row_keys(store: DataFrame) -> DataFrame:
    """Split a review store's row keys, returning ``row_key, movieid, reviewid, content``."""
    return store.select(
        "row_key",
        extract_movieid_from_key("row_key").alias("movieid"),
        reviewid_of_key("row_key").alias("reviewid"),
        "content",
    )


def _with_fields(
    frames: DataFrame, review_format: ReviewFormat, movieid: Column, too_short: Column
) -> DataFrame:
    url_pos = F.instr("frame", review_format.url_prefix)
    id_pos = url_pos + len(review_format.url_prefix)
    separator_pos = F.position(F.lit(review_format.separator), "frame", id_pos)
    reason = (
        F.when(too_short, "short")
        .when(url_pos == 0, "no_url")
        .when(separator_pos == 0, "no_separator")
        .when(separator_pos - id_pos < 2, "no_reviewid")
        .when(movieid == "", "no_movieid")
    )
    return frames.filter(has_content("frame")).withColumns(
        {
            "movieid": movieid,
            "reviewid": F.substr("frame", id_pos, separator_pos - id_pos - 1),
            "content": strip_blanks(
                F.substr("frame", separator_pos + len(review_format.separator))
            ),
            "reason": reason,
        }
    )
