"""Replicate keyed tables from a change data capture (CDC) stream.

For each key, the change with the highest message position wins, so results do not depend on duplicates, arrival order
or batch boundaries. Deletes are not applied: a replica retains every row it has received.
"""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.folders import Folder
from cinelake.operators.changes import (
    PRODUCTION_CAPTURE,
    REJECTED_OUTCOMES,
    Capture,
    prefilter_by_table,
    get_rejected_changes,
    route_changes,
    prepare_table_rows,
)
from cinelake.operators.grouping import (
    assign_range_blocks,
    aggregate_preceding,
    latest_per_key,
)
from cinelake.operators.offsets import get_consumed_messages, get_pending_messages
from cinelake.schemas import (
    CDC_MESSAGE_SCHEMA,
    MESSAGE_POSITION_COLUMNS,
    SAVED_OFFSET_SCHEMA,
    TableSpec,
)
from cinelake.sinks.batch_log import BatchLog
from cinelake.sinks.keyed_table import KeyedTable, once_per_key
from cinelake.sinks.stores import OffsetLedger, open_replicated_table
from cinelake.streaming.batches import for_each_batch
from cinelake.workspace import (
    cached,
    materialize_partitioned,
    run_concurrently,
    repartition_small_input,
)

log = logging.getLogger(__name__)

CONSUMER_GROUP = "replication"
# 80 messages per second for 6 seconds.
MESSAGES_PER_PARTITION = 480

_COUNT_KEYS = ("batch", "table_name", "outcome")
_TOPIC_PARTITION_COLUMNS = ["topic", "msg_partition"]
_BATCH_STATS_SCHEMA = (
    "batch int, topic string, msg_partition int, messages bigint, loaded bigint, "
    "first_offset bigint, next_offset bigint"
)


class Replica:
    """A replication target: ``tables``, rejected messages in ``quarantine``, ``batch_counts`` and an offset ``ledger``."""

    def __init__(
        self, spark: SparkSession, target: str, capture: Capture = PRODUCTION_CAPTURE
    ):
        self._spark = spark
        self._specs = {spec.name: spec for spec in capture.tables}
        self.tables = {
            spec.name: open_replicated_table(
                spark, f"{target}/tables/{spec.name}", spec
            )
            for spec in capture.tables
        }
        quarantine_schema = f"{CDC_MESSAGE_SCHEMA}, table_name string, reason string"
        self.quarantine = KeyedTable(
            spark,
            f"{target}/quarantine",
            quarantine_schema,
            MESSAGE_POSITION_COLUMNS,
            once_per_key,
        )
        counts_schema = (
            "batch string, table_name string, outcome string, changes bigint"
        )
        self.batch_counts = KeyedTable(
            spark, f"{target}/batch_counts", counts_schema, _COUNT_KEYS, once_per_key
        )
        self.ledger = OffsetLedger(spark, f"{target}/offsets")

    def seed(
        self, snapshots: Mapping[str, DataFrame], saved_offsets: DataFrame | None = None
    ) -> "Replica":
        """Initialize the replica from table snapshots and their offsets. Seeding only takes effect once."""
        seed_actions = [
            partial(self.tables[name].seed, df) for name, df in snapshots.items()
        ]
        if saved_offsets is not None:
            seed_actions.append(partial(self.ledger.seed, saved_offsets))
        run_concurrently(self._spark, *seed_actions)
        return self

    def read(self, name: str) -> DataFrame:
        """Return a table's current rows, with only the columns in its spec."""
        return self.tables[name].read().select(*self._specs[name].columns)

    def apply(
        self,
        routed_df: DataFrame,
        label: str,
        load_time: datetime | None = None,
        group: str | None = None,
    ) -> DataFrame:
        """Write a batch of routed changes, rejected messages and counts, then commit the offsets for ``group``.

        Returns the number of ``changes``, the ``first_offset`` and the maximum ``msg_offset`` per topic partition,
        table and outcome. Counts and offsets are derived from this summary to avoid rescanning the batch.
        """
        rejected_value = F.when(
            F.col("outcome").isin(*REJECTED_OUTCOMES), F.col("msg_value")
        )
        # Group unknown tables together so that message content cannot inflate the summary's cardinality.
        known_table = F.when(
            F.col("table_name").isin(list(self.tables)), F.col("table_name")
        ).alias("table_name")
        with cached(routed_df.withColumn("msg_value", rejected_value)) as batch_df:
            offset_aggs = F.min("msg_offset").alias("first_offset"), F.max(
                "msg_offset"
            ).alias("msg_offset")
            grouped = batch_df.groupBy(
                *_TOPIC_PARTITION_COLUMNS, known_table, "outcome"
            )
            summary_arrow = grouped.agg(
                F.count("*").alias("changes"), *offset_aggs
            ).toArrow()
            counts_arrow = summary_arrow.group_by(["table_name", "outcome"]).aggregate(
                [("changes", "sum")]
            )
            counts_arrow = counts_arrow.rename_columns({"changes_sum": "changes"})
            # Coalesce these small results to one partition so they can be regrouped and merged without a shuffle.
            summary_df, counts_df = (
                self._spark.createDataFrame(table).coalesce(1)
                for table in (summary_arrow, counts_arrow)
            )
            counts = counts_arrow.to_pylist()
            load_counts = {
                row["table_name"]: row["changes"]
                for row in counts
                if row["outcome"] == "load"
            }

            def upsert_table(name: str) -> None:
                self.tables[name].upsert(
                    prepare_table_rows(batch_df, self._specs[name], load_time), label
                )

            writes = [partial(upsert_table, name) for name in load_counts]
            if any(row["outcome"] in REJECTED_OUTCOMES for row in counts):
                writes.append(
                    lambda: self.quarantine.upsert(
                        get_rejected_changes(batch_df), label
                    )
                )
            if counts:
                writes.append(
                    lambda: self.batch_counts.upsert(
                        counts_df.withColumn("batch", F.lit(label)), label
                    )
                )
            run_concurrently(self._spark, *writes)
            if group and counts:
                self.ledger.advance(summary_df, label, group)
        log.info("batch %s: changes loaded per table: %s", label, load_counts)
        return summary_df


def replicate(
    messages: DataFrame,
    target: str,
    group: str = CONSUMER_GROUP,
    load_time: datetime | None = None,
    capture: Capture = PRODUCTION_CAPTURE,
    trigger_seconds: float | None = None,
) -> Replica:
    """Apply a CDC stream to the replica in ``target``, starting from the consumer group's committed offsets.

    A failed write stops the stream before the group's offsets or Spark's checkpoint advance. After startup, the
    checkpoint rather than the ledger determines which messages are new, so out-of-order messages are not lost.
    """
    replica = Replica(messages.sparkSession, target, capture)
    checkpoint_path = f"{target}/progress/{group}"
    starting_offsets = _load_starting_offsets(
        messages.sparkSession, replica.ledger, checkpoint_path
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        pending_df = get_pending_messages(
            repartition_small_input(batch_df), starting_offsets, group
        )
        replica.apply(route_changes(pending_df, capture), label, load_time, group)

    for_each_batch(messages, process_batch, checkpoint_path, trigger_seconds)
    return replica


def catch_up(
    messages: DataFrame,
    target: str,
    initial_offsets: DataFrame | None = None,
    group: str = CONSUMER_GROUP,
    limit: int = MESSAGES_PER_PARTITION,
    batches: int | None = None,
    load_time: datetime | None = None,
    capture: Capture = PRODUCTION_CAPTURE,
) -> DataFrame:
    """Process a consumer group's backlog in up to ``batches`` batches of at most ``limit`` messages per partition.

    ``initial_offsets`` seeds a new replica. After that, only the replica's ledger determines what is pending, and
    offsets are committed only after a batch is written. Returns per-partition statistics for all batches so far.
    """
    if limit < 1:
        raise ValueError("the limit must be at least 1")
    spark = messages.sparkSession
    replica = Replica(spark, target, capture).seed({}, initial_offsets)
    keep_latest = partial(latest_per_key, version=["next_offset"])
    batch_stats = KeyedTable(
        spark,
        f"{target}/catch_up/{group}",
        _BATCH_STATS_SCHEMA,
        ["batch", *_TOPIC_PARTITION_COLUMNS],
        keep_latest,
    )
    saved_offsets = replica.ledger.read()
    # A batch whose offsets were not committed is retried with the same batch id.
    last_messages = batch_stats.read().select(
        "batch",
        *_TOPIC_PARTITION_COLUMNS,
        (F.col("next_offset") - 1).alias("msg_offset"),
    )
    first_batch_id = (
        get_consumed_messages(last_messages, saved_offsets, group)
        .agg(F.max("batch"))
        .first()[0]
        or 0
    ) + 1

    blocks_df = assign_range_blocks(
        get_pending_messages(messages, saved_offsets, group).distinct(),
        _TOPIC_PARTITION_COLUMNS,
        ["msg_offset"],
    )
    ranked_df = aggregate_preceding(
        blocks_df, _TOPIC_PARTITION_COLUMNS, ["msg_offset"], ahead=(F.sum, F.lit(1))
    )
    batch_col = (
        (first_batch_id + F.floor(F.zeroifnull("ahead") / limit))
        .cast("int")
        .alias("batch")
    )
    batched_df = ranked_df.select(*messages.columns, batch_col)
    if batches is not None and batches >= 0:
        batched_df = batched_df.filter(F.col("batch") < first_batch_id + batches)
    backlog_df = materialize_partitioned(batched_df, "batch", "backlog")
    for batch_id, batch_size in sorted(backlog_df.groupBy("batch").count().collect())[
        :batches
    ]:
        # Include the size so that a batch that has grown since a failed attempt is not treated as already written.
        label = f"catch-up-{group}-{batch_id}-{batch_size}"
        summary_df = replica.apply(
            route_changes(backlog_df.filter(F.col("batch") == batch_id), capture),
            label,
            load_time,
        )
        batch_stats.upsert(
            _aggregate_batch_stats(summary_df.withColumn("batch", F.lit(batch_id))),
            label,
        )
        replica.ledger.advance(summary_df, label, group)
    return batch_stats.read()


def backfill(
    messages: DataFrame,
    target: str,
    spec: TableSpec,
    label: str,
    load_time: datetime | None = None,
    capture: Capture = PRODUCTION_CAPTURE,
) -> Replica:
    """Merge one table's full change log into a replica as a single batch, ignoring committed offsets.

    Use this to restore missing rows. Run it while the stream is stopped, with a new ``label`` each time.
    """
    capture = capture.only(spec)
    replica = Replica(messages.sparkSession, target, capture)
    routed_df = route_changes(prefilter_by_table(messages, spec), capture)
    replica.apply(routed_df.filter(F.col("table_name") == spec.name), label, load_time)
    return replica


def _load_starting_offsets(
    spark: SparkSession, ledger: OffsetLedger, checkpoint_path: str
) -> DataFrame:
    """Return the offsets as of the stream's first start, saving them with its checkpoint if they were past the seed."""
    offset_snapshots = BatchLog(spark, checkpoint_path, SAVED_OFFSET_SCHEMA)
    if ledger.has_advanced() and not Folder(spark, checkpoint_path).find(
        "offsets/[0-9]*"
    ):
        offset_snapshots.append(ledger.read(), "ledger")
    return (
        offset_snapshots.read("ledger")
        if "ledger" in offset_snapshots
        else ledger.initial()
    )


def _aggregate_batch_stats(summary_df: DataFrame) -> DataFrame:
    return summary_df.groupBy("batch", *_TOPIC_PARTITION_COLUMNS).agg(
        F.sum("changes").alias("messages"),
        F.sum(F.when(F.col("outcome") == "load", F.col("changes")).otherwise(0)).alias(
            "loaded"
        ),
        F.min("first_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("next_offset"),
    )
