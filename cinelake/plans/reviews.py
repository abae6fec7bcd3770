"""Queries that parse, publish and store long reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.keys import build_review_key
from cinelake.functions.text import decode_utf8
from cinelake.operators.reviews import (
    CRAWLER_FORMAT,
    TOPIC_ORDER,
    ReviewFormat,
    get_valid_frames,
    parse_file_frames,
    parse_message_frames,
    extract_message_reviews,
    get_rejected_frames,
    split_row_keys,
)
from cinelake.sinks.datasets import write_dataset
from cinelake.sinks.stores import ReviewStore
from cinelake.sources.tables import read_table, stream_table
from cinelake.sources.text_files import read_text_folder
from cinelake.streaming.batches import write_stream_to_parquet, for_each_batch
from cinelake.streaming.publishing import preview_messages, publish_to_folder
from cinelake.streaming.review_ingest import ingest_review_files, ingest_reviews
from cinelake.workspace import new_temp_path


def scan_review_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the review topic and decode its message values as UTF-8."""
    messages = stream_table(spark, data_dir, "review_messages")
    return write_stream_to_parquet(
        messages.withColumn("msg_value", decode_utf8(F.col("msg_value"))),
        new_temp_path(spark, "topic"),
    )


def sink_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review topic's keys and values as text, printing the first few messages of each batch."""
    return preview_messages(
        stream_table(spark, data_dir, "review_messages"),
        new_temp_path(spark, "preview"),
    )


def drop_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews in each message, excluding messages with no reviews."""
    reviews = extract_message_reviews(read_table(spark, data_dir, "review_messages"))
    return reviews.groupBy("msg_partition", "msg_offset").agg(
        F.count("*").alias("reviews")
    )


def drop_short_frames(
    spark: SparkSession, data_dir: str, layout: ReviewFormat = CRAWLER_FORMAT
) -> DataFrame:
    """Return the frames that exceed the minimum length for a review."""
    frames = parse_message_frames(
        read_table(spark, data_dir, "review_messages"), layout
    )
    return frames.filter(F.col("units") > layout.min_units).select(
        *TOPIC_ORDER, "units", "frame"
    )


def extract_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from all complete frames, including short ones, to show what the length filter drops."""
    reviews = extract_message_reviews(
        read_table(spark, data_dir, "review_messages"), ReviewFormat(min_units=0)
    )
    return reviews.select(*TOPIC_ORDER, "movieid", "reviewid", "content")


def parse_reviews(
    spark: SparkSession, data_dir: str, layout: ReviewFormat = CRAWLER_FORMAT
) -> DataFrame:
    """Parse reviews from the topic, keeping each review's partition, offset and position within its message."""
    reviews = extract_message_reviews(
        read_table(spark, data_dir, "review_messages"), layout
    )
    return reviews.select(*TOPIC_ORDER, "msg_time", "movieid", "reviewid", "content")


def review_rejects(
    spark: SparkSession, data_dir: str, layout: ReviewFormat = CRAWLER_FORMAT
) -> DataFrame:
    """Write invalid frames and their rejection reasons to a quarantine folder, and return them."""
    frames = parse_message_frames(
        read_table(spark, data_dir, "review_messages"), layout
    )
    return write_dataset(
        get_rejected_frames(frames, TOPIC_ORDER), new_temp_path(spark, "quarantine")
    )


def scan_review_files(
    spark: SparkSession, data_dir: str, text_folder: str | None = None
) -> DataFrame:
    """Return crawled reviews with their file paths, from ``text_folder`` if set or else the ``text_files`` table."""
    if text_folder:
        files = read_text_folder(spark, text_folder, CRAWLER_FORMAT.delimiter)
    else:
        files = read_table(spark, data_dir, "text_files")
    return get_valid_frames(parse_file_frames(files)).select(
        "path", "pos", "movieid", "reviewid", "content"
    )


def sink_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish frames from the review files to a file-backed topic with six partitions, and return its messages."""
    files = stream_table(spark, data_dir, "text_files")
    messages = publish_to_folder(
        files, new_temp_path(spark, "topic"), new_temp_path(spark, "progress")
    )
    return messages.select(
        "msg_key",
        "pos",
        F.col("msg_value").cast("string"),
        "msg_partition",
        "msg_offset",
    )


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie ID and content of every stored review."""
    return split_row_keys(read_table(spark, data_dir, "review_store")).select(
        "movieid", "content"
    )


def review_key_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each row key in the review store into a movie ID and a review ID."""
    return split_row_keys(read_table(spark, data_dir, "review_store")).drop("content")


def review_key_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a second key to stored reviews, reversing the movie ID to distribute adjacent IDs across the key space."""
    reviews = split_row_keys(read_table(spark, data_dir, "review_store"))
    reversed_key = build_review_key("movieid", "reviewid", reverse_movieid=True)
    return reviews.select(
        "row_key", "movieid", "reviewid", reversed_key.alias("spread_key"), "content"
    )


def sink_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed reviews into an empty store, overwriting the content when a key repeats."""
    store = ReviewStore(spark, new_temp_path(spark, "reviews"))
    reviews = extract_message_reviews(stream_table(spark, data_dir, "review_messages"))
    for_each_batch(reviews, store.upsert, new_temp_path(spark, "progress"))
    return store.read().select("row_key", "content")


def job_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review topic into a copy of the store and return all reviews with their delivery counts."""
    path = new_temp_path(spark, "review-ingest")
    messages = stream_table(spark, data_dir, "review_messages")
    ReviewStore(spark, f"{path}/store").seed(
        read_table(spark, data_dir, "review_store")
    )
    store = ingest_reviews(
        messages, f"{path}/store", f"{path}/metrics", f"{path}/progress"
    )
    return store.read().select("row_key", "content", "deliveries")


def job_review_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review files into a copy of the store and return all reviews with their source file paths."""
    path = new_temp_path(spark, "file-ingest")
    ReviewStore(spark, f"{path}/store").seed(
        read_table(spark, data_dir, "review_store")
    )
    store = ingest_review_files(
        stream_table(spark, data_dir, "text_files"), f"{path}/store", f"{path}/progress"
    )
    return store.read().select(
        "row_key", "content", F.col("origin.path").alias("source_path")
    )
