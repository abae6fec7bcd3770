"""Resolve source addresses from the command line to input DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.terms import get_word_list
from cinelake.schemas import (
    CDC_MESSAGE_SCHEMA,
    COMMENTS,
    REVIEW_MESSAGE_SCHEMA,
    REVIEW_STORE_SCHEMA,
    TEXT_FILE_SCHEMA,
    WORD_LIST_SCHEMA,
)
from cinelake.sinks.keyed_table import KeyedTable
from cinelake.sinks.stores import ReviewStore, open_replicated_table
from cinelake.sources.jdbc import database_at, read_sql_table
from cinelake.sources.kafka import read_change_topics, stream_review_topic
from cinelake.sources.tables import stream_parquet
from cinelake.sources.text_files import read_text_folder


def parse_kafka_address(address: str) -> tuple[str, str] | None:
    """Parse ``kafka://<brokers>/<topics>`` into brokers and topics. Return None for a non-Kafka address."""
    if not address.startswith("kafka://"):
        return None
    brokers, _, topics = address.removeprefix("kafka://").partition("/")
    if not (brokers and topics):
        raise ValueError(f"expected kafka://<brokers>/<topics>, got {address}")
    return brokers, topics


def read_change_stream(
    spark: SparkSession,
    address: str,
    offsets_df: DataFrame,
    group: str,
    max_per_batch: int | None = None,
) -> DataFrame:
    """Stream CDC messages from Parquet, or from Kafka starting at the consumer group's saved offsets.

    ``max_per_batch`` overrides the default limit on files or messages per micro-batch.
    """
    if kafka := parse_kafka_address(address):
        return read_change_topics(
            spark, kafka[0], kafka[1].split(","), offsets_df, group, max_per_batch
        )
    return stream_parquet(spark, address, CDC_MESSAGE_SCHEMA, max_per_batch)


def read_change_log(
    spark: SparkSession, address: str, offsets_df: DataFrame, group: str
) -> DataFrame:
    """Read the CDC messages currently available. This is the batch equivalent of :func:`read_change_stream`."""
    if kafka := parse_kafka_address(address):
        return read_change_topics(
            spark, kafka[0], kafka[1].split(","), offsets_df, group, stream=False
        )
    return spark.read.schema(CDC_MESSAGE_SCHEMA).parquet(
        address, recursiveFileLookup=True
    )


def read_review_stream(
    spark: SparkSession,
    address: str,
    max_per_batch: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Stream review messages from Parquet or Kafka. Without a checkpoint, Kafka is read from ``starting_offsets``."""
    if kafka := parse_kafka_address(address):
        return stream_review_topic(spark, *kafka, starting_offsets, max_per_batch)
    return stream_parquet(spark, address, REVIEW_MESSAGE_SCHEMA, max_per_batch)


def load_text_files(spark: SparkSession, address: str, names: str = "*") -> DataFrame:
    """Load text files from a Parquet table with one row per file, or line by line from a folder."""
    if _is_parquet(address):
        return spark.read.schema(TEXT_FILE_SCHEMA).parquet(address)
    return read_text_folder(spark, address, names=names)


def load_text_file_stream(
    spark: SparkSession, address: str, delimiter: str, max_per_batch: int | None = None
) -> DataFrame:
    """Stream text files as they are added to a Parquet table or a folder."""
    if _is_parquet(address):
        return stream_parquet(spark, address, TEXT_FILE_SCHEMA, max_per_batch)
    return read_text_folder(
        spark, address, delimiter, stream=True, files_per_batch=max_per_batch
    )


def resolve_text_folder(address: str) -> str | None:
    """Return the address if it refers to a folder of text files, or None for a Parquet table."""
    return None if _is_parquet(address) else address


def load_reviews(spark: SparkSession, address: str) -> DataFrame:
    """Load reviews from a Parquet table or a review store written by the ingestion jobs."""
    if _is_parquet(address):
        return spark.read.schema(REVIEW_STORE_SCHEMA).parquet(address)
    return _read_existing_table(ReviewStore(spark, address).table, address)


def load_comments(spark: SparkSession, address: str) -> DataFrame:
    """Load comments from a JDBC database, a Parquet table or a replicated table's folder."""
    if address.startswith("jdbc:"):
        return read_sql_table(
            spark, database_at(spark, address), COMMENTS.name, split_by="id"
        )
    if _is_parquet(address):
        return spark.read.schema(COMMENTS.ddl).parquet(address)
    return _read_existing_table(
        open_replicated_table(spark, address, COMMENTS), address
    )


def load_word_list(spark: SparkSession, address: str, list_name: str) -> DataFrame:
    """Load the named list from a Parquet table of word lists, or read a text file with one word per line."""
    if _is_parquet(address):
        return get_word_list(
            spark.read.schema(WORD_LIST_SCHEMA).parquet(address), list_name
        )
    return spark.read.text(address).toDF("word")


def _read_existing_table(table: KeyedTable, address: str) -> DataFrame:
    if not table.exists():
        raise FileNotFoundError(f"no table has been written to {address}")
    return table.read()


def _is_parquet(address: str) -> bool:
    return address.rstrip("/").endswith(".parquet")
