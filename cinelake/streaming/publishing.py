"""Publish the crawler's files to a topic and preview a topic's messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import decode_utf8
from cinelake.operators.grouping import assign_range_blocks, aggregate_preceding
from cinelake.operators.reviews import CRAWLER_FORMAT, ReviewFormat, split_review_files
from cinelake.schemas import REVIEW_MESSAGE_SCHEMA
from cinelake.sinks.batch_log import BatchLog
from cinelake.streaming.batches import parse_batch_id, for_each_batch

TOPIC_PARTITIONS = 6

_OFFSETS_PER_BATCH = 1 << 36


def build_file_messages(
    files: DataFrame, layout: ReviewFormat = CRAWLER_FORMAT
) -> DataFrame:
    """Build one message per non-blank frame of the review files, with the path as both key and value prefix."""
    return split_review_files(files, layout).select(
        F.col("path").alias("msg_key"),
        "pos",
        F.concat("path", "frame").cast("binary").alias("msg_value"),
    )


def publish_to_kafka(
    files: DataFrame,
    brokers: str,
    topic: str,
    checkpoint_dir: str,
    layout: ReviewFormat = CRAWLER_FORMAT,
    every_seconds: float | None = None,
) -> None:
    """Publish a stream of review files to Kafka with at-least-once delivery, preserving order within each file."""

    def process_batch(batch: DataFrame, _: str) -> None:
        # Kafka guarantees per-key ordering only within one producer, so a single task must send all of a file's frames.
        sorted_messages = (
            build_file_messages(batch, layout)
            .repartition("msg_key")
            .sortWithinPartitions("msg_key", "pos")
        )
        records = sorted_messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").option("kafka.bootstrap.servers", brokers).option(
            "topic", topic
        ).save()

    for_each_batch(files, process_batch, checkpoint_dir, every_seconds)


def publish_to_folder(
    files: DataFrame,
    path: str,
    checkpoint_dir: str,
    layout: ReviewFormat = CRAWLER_FORMAT,
    every_seconds: float | None = None,
    num_partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish a stream of review files exactly once to a directory that emulates a topic, and return its messages.

    Each batch gets its own offset range, within which offsets are ordered by path and frame position.
    """
    topic_log = BatchLog(files.sparkSession, path, f"{REVIEW_MESSAGE_SCHEMA}, pos int")

    def process_batch(batch: DataFrame, label: str) -> None:
        sort_columns = ["msg_key", "pos"]
        blocks = assign_range_blocks(
            build_file_messages(batch, layout), [], sort_columns
        )
        with_row_numbers = aggregate_preceding(
            blocks, [], sort_columns, before=(F.sum, F.lit(1))
        )
        messages = with_row_numbers.select(
            F.pmod(F.hash("msg_key"), num_partitions).alias("msg_partition"),
            (F.zeroifnull("before") + parse_batch_id(label) * _OFFSETS_PER_BATCH).alias(
                "msg_offset"
            ),
            F.current_timestamp().alias("msg_time"),
            "msg_key",
            "msg_value",
            "pos",
        )
        topic_log.append(messages, label)

    for_each_batch(files, process_batch, checkpoint_dir, every_seconds)
    return topic_log.read()


def preview_messages(
    messages: DataFrame,
    path: str,
    show: Callable[[DataFrame], None] = lambda df: df.show(5, truncate=60),
    every_seconds: float | None = None,
) -> DataFrame:
    """Store a stream's keys and values as text, call ``show`` on each batch, and return all stored messages."""
    schema = "msg_partition int, msg_offset bigint, msg_key string, value_text string"
    message_log = BatchLog(messages.sparkSession, f"{path}/messages", schema)

    def process_batch(batch: DataFrame, label: str) -> None:
        message_log.append(batch, label)
        show(message_log.read(label))

    value_text = decode_utf8(F.col("msg_value")).alias("value_text")
    decoded_messages = messages.select(
        "msg_partition", "msg_offset", "msg_key", value_text
    )
    for_each_batch(decoded_messages, process_batch, f"{path}/progress", every_seconds)
    return message_log.read()
