"""Queries that read and audit the change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.json_values import (
    get_field_text,
    extract_nested_json,
    decode_json_value,
)
from cinelake.functions.times import date_from_days, to_local_timestamp
from cinelake.operators.change_audits import (
    lost_rows,
    schema_drift,
    unapplied_deletes,
    value_history,
)
from cinelake.operators.changes import (
    PRODUCTION_CAPTURE,
    Capture,
    compact_log,
    drop_tombstones,
    parse_changes,
    route_changes,
    extract_table_changes,
    unwrap_events,
)
from cinelake.operators.grouping import filter_not_null
from cinelake.operators.offsets import (
    get_consumed_messages,
    compute_consumer_lag,
    parse_ledger,
    get_pending_messages,
    with_resume_offsets,
)
from cinelake.schemas import (
    CATALOGUE,
    COMMENTS,
    MESSAGE_POSITION_COLUMNS,
    REVIEW_METADATA,
)
from cinelake.sinks.datasets import write_dataset
from cinelake.sources.tables import read_replicated_tables, read_table, stream_table
from cinelake.streaming.batches import write_stream_to_parquet
from cinelake.streaming.monitors import count_table_changes
from cinelake.streaming.replication import CONSUMER_GROUP
from cinelake.workspace import new_temp_path, repartition_small_input

TOPIC_PREFIX = "src-db1.films."


def scan_cdc_topics(
    spark: SparkSession, data_dir: str, topic_prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Read the six replicated tables' topics as one stream from the earliest offsets, including replayed messages."""
    topics = [topic_prefix + spec.name for spec in PRODUCTION_CAPTURE.tables]
    messages = stream_table(spark, data_dir, "cdc_messages").filter(
        F.col("topic").isin(topics)
    )
    return write_stream_to_parquet(messages, new_temp_path(spark, "change-topics"))


def scan_from_offsets(
    spark: SparkSession, data_dir: str, group: str = CONSUMER_GROUP
) -> DataFrame:
    """Return the deduplicated messages a consumer group would read when resuming from its saved offsets."""
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    return get_pending_messages(
        _read_cdc_messages(spark, data_dir), saved_offsets, group
    ).distinct()


def cdc_drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tombstones (messages with a null value) from the CDC feed."""
    return drop_tombstones(_read_cdc_messages(spark, data_dir))


def cdc_parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each well-formed message's database, table and raw payload (null unless it is a JSON object)."""
    parsed = filter_not_null(
        parse_changes(_read_cdc_messages(spark, data_dir)), "table_name"
    )
    payload = F.when(
        F.col("payload").isNotNull(), extract_nested_json("msg_value", "payload")
    )
    return parsed.select(
        *MESSAGE_POSITION_COLUMNS,
        "db_name",
        "table_name",
        payload.alias("payload_json")
    )


def cdc_capture_filter(
    spark: SparkSession, data_dir: str, capture: Capture = PRODUCTION_CAPTURE
) -> DataFrame:
    """Return messages from allowed databases, filtering out excluded tables."""
    parsed = parse_changes(_read_cdc_messages(spark, data_dir))
    return parsed.filter(capture.admits()).select(
        *MESSAGE_POSITION_COLUMNS, "db_name", "table_name"
    )


def cdc_route(
    spark: SparkSession, data_dir: str, capture: Capture = PRODUCTION_CAPTURE
) -> DataFrame:
    """Return each message's routing outcome: ``load``, or the reason it is dropped or rejected."""
    routed = route_changes(_read_cdc_messages(spark, data_dir), capture)
    return routed.select(
        *MESSAGE_POSITION_COLUMNS, "db_name", "table_name", "outcome", "id"
    ).distinct()


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the after-image, source table, operation and event time from each change event envelope."""
    return unwrap_events(_read_cdc_messages(spark, data_dir)).distinct()


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode review metadata changes into typed columns."""
    return (
        extract_table_changes(_read_cdc_messages(spark, data_dir), REVIEW_METADATA)
        .drop("msg_time")
        .distinct()
    )


def epoch_days_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment change's ``comment_time`` as both epoch days and a date."""
    routed = route_changes(
        _read_cdc_messages(spark, data_dir), PRODUCTION_CAPTURE.only(COMMENTS)
    ).filter("outcome = 'load'")
    epoch_days = decode_json_value(
        get_field_text("field_names", "field_values", "comment_time"), "int"
    )
    return routed.select(
        *MESSAGE_POSITION_COLUMNS,
        epoch_days.alias("days"),
        date_from_days(epoch_days).alias("comment_time")
    )


def stamp_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert message timestamps to Asia/Shanghai local time to match the stored tables."""
    return _read_cdc_messages(spark, data_dir).select(
        *MESSAGE_POSITION_COLUMNS,
        "msg_time",
        to_local_timestamp("msg_time").alias("local_time")
    )


def cdc_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed changes per table in 6-second tumbling windows."""
    return count_table_changes(
        stream_table(spark, data_dir, "cdc_messages"),
        new_temp_path(spark, "table-counts"),
    )


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to the latest write per key, save it to a new directory and return it."""
    return write_dataset(
        compact_log(_read_cdc_messages(spark, data_dir)),
        new_temp_path(spark, "compacted-log"),
    )


def offset_key_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved offset into topic, partition and offset, and add the message offset it would resume from."""
    offsets = parse_ledger(read_table(spark, data_dir, "saved_offsets"))
    return with_resume_offsets(offsets, _read_cdc_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consumer lag for each saved offset and whether the offset is valid for a restart."""
    return compute_consumer_lag(
        read_table(spark, data_dir, "saved_offsets"),
        _read_cdc_messages(spark, data_dir),
    )


def cdc_lost_rows(
    spark: SparkSession, data_dir: str, group: str = CONSUMER_GROUP
) -> DataFrame:
    """Find rows that are missing from the stored tables even though their changes were consumed."""
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    consumed = get_consumed_messages(
        repartition_small_input(_read_cdc_messages(spark, data_dir)),
        saved_offsets,
        group,
    )
    return lost_rows(route_changes(consumed), read_replicated_tables(spark, data_dir))


def cdc_unapplied_deletes(
    spark: SparkSession, data_dir: str, topic_prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Find rows deleted at the source that are still stored, since replication does not apply deletes."""
    return unapplied_deletes(
        _read_cdc_messages(spark, data_dir),
        read_replicated_tables(spark, data_dir),
        topic_prefix,
    )


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown fields that a load would silently ignore and missing columns that it would leave null."""
    return schema_drift(route_changes(_read_cdc_messages(spark, data_dir)))


def movie_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each catalogue row's site rating."""
    changes = extract_table_changes(
        _read_cdc_messages(spark, data_dir), CATALOGUE, ["id", "movieid", "site_rate"]
    )
    return value_history(changes, "site_rate", ["movieid"])


def _read_cdc_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdc_messages")
