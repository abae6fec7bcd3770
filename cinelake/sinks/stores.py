"""Keyed tables maintained by the jobs, each with its own merge function for rows that share a key."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.keys import usable_offset
from cinelake.operators.grouping import latest_per_key
from cinelake.operators.metrics import add_up_records
from cinelake.operators.offsets import compute_next_offsets
from cinelake.schemas import (
    MESSAGE_POSITION_COLUMNS,
    METRIC_RECORD_SCHEMA,
    REVIEW_STORE_SCHEMA,
    SAVED_OFFSET_SCHEMA,
    TableSpec,
)
from cinelake.sinks.batch_log import BatchLog
from cinelake.sinks.keyed_table import KeyedTable


def open_replicated_table(
    spark: SparkSession, path: str, spec: TableSpec
) -> KeyedTable:
    """Open a replicated table that stores each row's change message position and keeps the highest per ``id``."""
    schema = f"{spec.ddl}, topic string, msg_partition int, msg_offset bigint"
    return KeyedTable(
        spark,
        path,
        schema,
        ["id"],
        partial(latest_per_key, version=MESSAGE_POSITION_COLUMNS),
    )


class ReviewStore:
    """Review bodies keyed by ``row_key``, with the number of ``deliveries`` and the latest delivery's ``origin``.

    A store is intended to have a single source. If it has several, tailed files take precedence over files read once,
    which take precedence over a topic. An ``indexed`` store supports key lookups without a full scan.
    """

    _ORIGIN = {
        "run": "int",
        "modified_time": "timestamp",
        "path": "string",
        "msg_partition": "int",
        "msg_offset": "bigint",
        "pos": "int",
    }

    def __init__(self, spark: SparkSession, path: str, indexed: bool = False):
        origin_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self._ORIGIN.items()
        )
        schema = (
            f"{REVIEW_STORE_SCHEMA}, deliveries bigint, origin struct<{origin_ddl}>"
        )
        self.table = KeyedTable(
            spark,
            path,
            schema,
            ["row_key"],
            self._merge,
            index=["row_key"] if indexed else (),
        )

    def seed(self, existing_reviews: DataFrame) -> "ReviewStore":
        """Initialize the store with a copy of existing ``row_key, content`` rows."""
        self.table.seed(existing_reviews)
        return self

    def as_rows(self, reviews: DataFrame) -> DataFrame:
        """Convert parsed reviews to the store's schema."""
        missing_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in self._ORIGIN.items()
            if name not in reviews.columns
        }
        return reviews.withColumns(missing_columns).select(
            "row_key",
            "content",
            F.lit(1).cast("bigint").alias("deliveries"),
            F.struct(*self._ORIGIN).alias("origin"),
        )

    def upsert(self, reviews: DataFrame, label: str) -> None:
        """Upsert a batch of parsed reviews."""
        self.table.upsert(self.as_rows(reviews), label)

    def read(self) -> DataFrame:
        """Return the current reviews."""
        return self.table.read().fillna(0, "deliveries")

    @staticmethod
    def _merge(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Seeded rows have a null origin. Wrapping it in a struct makes max_by rank them oldest instead of skipping them.
        return df.groupBy(*keys).agg(
            F.max_by("content", F.struct("origin")).alias("content"),
            F.sum("deliveries").alias("deliveries"),
            F.max("origin").alias("origin"),
        )


class MetricsStore:
    """Metric records: window counts that late reviews can still increment, and one appended record per run."""

    def __init__(self, spark: SparkSession, path: str):
        self.windows = KeyedTable(
            spark, f"{path}/windows", METRIC_RECORD_SCHEMA, ["id"], add_up_records
        )
        self.runs = BatchLog(spark, f"{path}/runs", METRIC_RECORD_SCHEMA)

    def read(self) -> DataFrame:
        """Return the union of the window and run records."""
        return self.windows.read().unionByName(self.runs.read())


class OffsetLedger:
    """Consumer group offsets that never decrease. Entries that no batch updates are preserved, even if malformed."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SAVED_OFFSET_SCHEMA}, advanced boolean"
        self._table = KeyedTable(
            spark,
            path,
            schema,
            ["group_id", "ledger_key"],
            self._merge,
            accumulate=True,
        )

    def seed(self, saved_offsets: DataFrame) -> "OffsetLedger":
        """Initialize the ledger with a copy of existing offsets."""
        self._table.seed(saved_offsets)
        return self

    def initial(self) -> DataFrame:
        """Return the entries that the ledger was seeded with."""
        return self._table.seeded_rows().drop("advanced")

    def has_advanced(self) -> bool:
        """Return whether any consumer group has committed a batch since the ledger was seeded."""
        return self._table.has_changes()

    def advance(self, messages: DataFrame, label: str, group: str) -> None:
        """Commit a consumer group's offsets for a batch of messages."""
        self._table.upsert(
            compute_next_offsets(messages, group).withColumn("advanced", F.lit(True)),
            label,
        )

    def read(self) -> DataFrame:
        """Return the current entries for all consumer groups."""
        return self._table.read().drop("advanced")

    @staticmethod
    def _merge(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
        committed_offset = F.when(
            F.col("advanced"), F.col("next_offset").try_cast("decimal(20, 0)")
        )
        parsed_entries = entries.withColumn(
            "number", F.coalesce(committed_offset, usable_offset("next_offset"))
        )
        return latest_per_key(parsed_entries, keys, ["number", "advanced"]).drop(
            "number"
        )
