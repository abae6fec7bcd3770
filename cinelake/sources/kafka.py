"""Readers for Kafka topics. Requires Spark's ``spark-sql-kafka`` package on the classpath."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.text import decode_utf8
from cinelake.operators.offsets import get_group_offsets

EARLIEST_OFFSET = -2
MESSAGES_PER_BATCH = 1_000_000


def build_reader_options(
    brokers: str,
    topics: Sequence[str],
    starting_offsets: str,
    tasks: int,
    messages_per_batch: int | None = None,
) -> dict[str, str]:
    """Build the Kafka source options. Large partitions are split into offset ranges to run about ``tasks`` tasks."""
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "minPartitions": str(tasks),
        "maxOffsetsPerTrigger": str(messages_per_batch or MESSAGES_PER_BATCH),
    }


def count_partitions(
    spark: SparkSession, brokers: str, topics: Sequence[str]
) -> dict[str, int]:
    """Fetch each topic's partition count from the brokers, using the Kafka client bundled with Spark's connector."""
    properties = spark._jvm.java.util.Properties()
    properties.setProperty("bootstrap.servers", brokers)
    for field in ("key", "value"):
        properties.setProperty(
            f"{field}.deserializer",
            "org.apache.kafka.common.serialization.ByteArrayDeserializer",
        )
    consumer = getattr(spark._jvm, "org.apache.kafka.clients.consumer.KafkaConsumer")(
        properties
    )
    try:
        return {topic: consumer.partitionsFor(topic).size() for topic in topics}
    finally:
        consumer.close()


def build_starting_offsets(
    ledger: DataFrame, group: str, partition_counts: Mapping[str, int]
) -> str:
    """Build the ``startingOffsets`` JSON, which must list every partition, from a consumer group's saved offsets.

    Partitions without a valid entry start at the earliest offset.
    """
    offset_keys = [
        f"{topic}-{partition}"
        for topic, count in partition_counts.items()
        for partition in range(count)
    ]
    saved_offsets = dict(
        get_group_offsets(ledger, group)
        .filter(F.col("ledger_key").isin(offset_keys))
        .collect()
    )
    return json.dumps(
        {
            topic: {
                str(partition): saved_offsets.get(
                    f"{topic}-{partition}", EARLIEST_OFFSET
                )
                for partition in range(count)
            }
            for topic, count in partition_counts.items()
        }
    )


def normalize_kafka_records(records: DataFrame, text_values: bool) -> DataFrame:
    """Convert Kafka records to the column names and types that the jobs expect."""
    value = F.col("value")
    return records.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        decode_utf8(F.col("key")).alias("msg_key"),
        (decode_utf8(value) if text_values else value).alias("msg_value"),
    )


def read_change_topics(
    spark: SparkSession,
    brokers: str,
    topics: Sequence[str],
    ledger: DataFrame,
    group: str,
    messages_per_batch: int | None = None,
    stream: bool = True,
) -> DataFrame:
    """Read change topics from a consumer group's saved offsets, as a stream or as a batch up to the latest offsets."""
    starting_offsets = build_starting_offsets(
        ledger, group, count_partitions(spark, brokers, topics)
    )
    tasks = spark.sparkContext.defaultParallelism
    options = build_reader_options(
        brokers, topics, starting_offsets, tasks, messages_per_batch
    )
    return normalize_kafka_records(
        load_records(spark, options, stream), text_values=True
    )


def stream_review_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    messages_per_batch: int | None = None,
) -> DataFrame:
    """Stream the raw review topic. Values stay binary because their headers are not valid text."""
    tasks = spark.sparkContext.defaultParallelism
    options = build_reader_options(
        brokers, [topic], starting_offsets, tasks, messages_per_batch
    )
    return normalize_kafka_records(
        load_records(spark, options, stream=True), text_values=False
    )


def load_records(
    spark: SparkSession, options: Mapping[str, str], stream: bool
) -> DataFrame:
    """Load raw Kafka records with the connector's schema."""
    return (
        (spark.readStream if stream else spark.read)
        .format("kafka")
        .options(**options)
        .load()
    )
