"""Queries that load the CDC feed into replicas of the stored tables."""

import math
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.changes import (
    PRODUCTION_CAPTURE,
    TEST_DATABASE_CAPTURE,
    route_changes,
    prepare_table_rows,
)
from cinelake.operators.grouping import union_with_label
from cinelake.operators.offsets import get_pending_messages
from cinelake.schemas import (
    CATALOGUE,
    COMMENTS,
    INGEST_METRICS,
    LIST_MEMBERS,
    MESSAGE_POSITION_COLUMNS,
    MOVIE_LISTS,
    REVIEW_METADATA,
    SMOKE_TABLE,
    VIEWING_LOG,
    TableSpec,
)
from cinelake.sinks.stores import OffsetLedger, open_replicated_table
from cinelake.sources.tables import read_replicated_tables, read_table, stream_table
from cinelake.streaming.batches import for_each_batch
from cinelake.streaming.replication import (
    CONSUMER_GROUP,
    MESSAGES_PER_PARTITION,
    Replica,
    backfill,
    catch_up,
    replicate,
)
from cinelake.streaming.snapshots import publish_snapshot
from cinelake.streaming.totals import maintain_movie_ratings
from cinelake.workspace import new_temp_path, run_concurrently

# A fixed load time keeps these queries deterministic. The jobs themselves default to the current time.
LOAD_TIME = datetime(2024, 3, 9, 18, tzinfo=UTC)


def job_cdc_replication(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Stream pending changes into the six replicated tables and label each row as kept, replaced or added."""
    replica_path = new_temp_path(spark, "replica")
    stored_tables = read_replicated_tables(spark, data_dir)
    Replica(spark, replica_path).seed(
        stored_tables, read_table(spark, data_dir, "saved_offsets")
    )
    replica = replicate(
        stream_table(spark, data_dir, "cdc_messages"),
        replica_path,
        CONSUMER_GROUP,
        load_time,
    )

    output_columns = ["id", "movieid", "created_time"]
    tables = replica.tables.items()
    join_keys = ["id", "table_name"]
    seeded_df = union_with_label(
        {name: table.seeded_rows().select(output_columns) for name, table in tables},
        "table_name",
    )
    changed_df = union_with_label(
        {
            name: table.changed_rows().select(*output_columns, "msg_offset")
            for name, table in tables
        },
        "table_name",
    )
    is_unchanged = changed_df["id"].isNull()
    # A change replaces the whole row, so its nulls also overwrite existing values.
    merged_columns = [
        F.when(is_unchanged, seeded_df[name]).otherwise(changed_df[name]).alias(name)
        for name in seeded_df.columns
    ]
    action = (
        F.when(is_unchanged, "kept")
        .when(seeded_df["id"].isNull(), "added")
        .otherwise("replaced")
    )
    joined_df = seeded_df.join(
        changed_df, [seeded_df[name] == changed_df[name] for name in join_keys], "full"
    )
    return joined_df.select(*merged_columns, action.alias("action"), "msg_offset")


def job_cdc_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-partition statistics for up to eight backlog batches, restarting the job after the first."""
    messages = read_table(spark, data_dir, "cdc_messages")
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    backlog = (
        get_pending_messages(messages, saved_offsets, CONSUMER_GROUP)
        .select(*MESSAGE_POSITION_COLUMNS)
        .distinct()
    )
    max_partition_lag = (
        backlog.groupBy("topic", "msg_partition").count().agg(F.max("count")).first()[0]
        or 0
    )
    replica_path = new_temp_path(spark, "replica")
    limit = max(MESSAGES_PER_PARTITION, math.ceil(max_partition_lag / 8))
    Replica(spark, replica_path).seed(
        read_replicated_tables(spark, data_dir), saved_offsets
    )
    catch_up(messages, replica_path, limit=limit, batches=1, load_time=LOAD_TIME)
    return catch_up(messages, replica_path, limit=limit, load_time=LOAD_TIME)


def job_snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored rows to a folder as CDC messages for bootstrapping a replica, and return the messages."""
    messages = publish_snapshot(
        read_replicated_tables(spark, data_dir), new_temp_path(spark, "snapshot")
    )
    row_id = F.from_json("msg_key", "payload struct<id bigint>")["payload"]["id"].alias(
        "id"
    )
    return messages.select(
        F.substring_index("topic", ".", -1).alias("table_name"), row_id, "*"
    ).drop("msg_time")


def load_doulist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the user-created movie lists from their full change log."""
    return _backfill_table(spark, data_dir, MOVIE_LISTS)


def load_doulist_movie_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the movie list members from their full change log."""
    return _backfill_table(spark, data_dir, LIST_MEMBERS)


def load_film_critics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the long review metadata from its full change log."""
    return _backfill_table(spark, data_dir, REVIEW_METADATA)


def load_movie_base_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the owner's viewing log from its full change log."""
    return _backfill_table(spark, data_dir, VIEWING_LOG)


def load_movie_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the movie catalogue from its full change log."""
    return _backfill_table(spark, data_dir, CATALOGUE)


def load_movie_essay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the short comments from their full change log."""
    return _backfill_table(spark, data_dir, COMMENTS)


def load_steaming_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the test database's ingestion metrics into an empty table, with timestamps in Shanghai time."""
    return _load_test_database_table(spark, data_dir, INGEST_METRICS)


def load_tbl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the test database's smoke test rows into an empty table."""
    return _load_test_database_table(spark, data_dir, SMOKE_TABLE)


def sink_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed comment changes into an empty keyed table and return each row with its message position."""
    messages = stream_table(spark, data_dir, "cdc_messages")
    comments_capture = PRODUCTION_CAPTURE.only(COMMENTS)
    table = open_replicated_table(spark, new_temp_path(spark, "comments"), COMMENTS)
    changes = prepare_table_rows(
        route_changes(messages, comments_capture), COMMENTS, LOAD_TIME
    )
    for_each_batch(changes, table.upsert, new_temp_path(spark, "progress"))
    return table.read()


def offset_ledger(
    spark: SparkSession, data_dir: str, group: str = CONSUMER_GROUP
) -> DataFrame:
    """Return the saved offsets of all consumer groups after ``group`` has consumed the entire CDC feed."""
    path = new_temp_path(spark, "ledger")
    ledger = OffsetLedger(spark, path).seed(
        read_table(spark, data_dir, "saved_offsets")
    )
    positions = stream_table(spark, data_dir, "cdc_messages").select(
        *MESSAGE_POSITION_COLUMNS
    )
    for_each_batch(positions, partial(ledger.advance, group=group), f"{path}/progress")
    return ledger.read()


def stream_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each movie's comment count and mean star rating as comments are added and edited."""
    messages = stream_table(spark, data_dir, "cdc_messages")
    comments = read_table(spark, data_dir, COMMENTS.name)
    return maintain_movie_ratings(
        messages, comments, new_temp_path(spark, "movie-ratings")
    )


def _backfill_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    messages = read_table(spark, data_dir, "cdc_messages")
    replica_path = new_temp_path(spark, "replica")
    replica = Replica(spark, replica_path)
    run_concurrently(
        spark,
        lambda: replica.seed({spec.name: read_table(spark, data_dir, spec.name)}),
        lambda: backfill(messages, replica_path, spec, "backfill", LOAD_TIME),
    )
    return replica.read(spec.name)


def _load_test_database_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    messages = read_table(spark, data_dir, "cdc_messages")
    replica_path = new_temp_path(spark, "replica")
    return backfill(
        messages, replica_path, spec, "backfill", LOAD_TIME, TEST_DATABASE_CAPTURE
    ).read(spec.name)
