"""Merge-on-read upserts on plain Parquet: each batch is appended, and readers see one merged row per key."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.grouping import latest_per_key
from cinelake.sinks.batch_log import BatchLog

MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

_SEED_LABEL = "000000"
_ROWS_PER_BUCKET = 100_000
_LEAST_BUCKETS, _MOST_BUCKETS = 8, 1 << 16


def once_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key. Use as the merge function when the key determines all other columns."""
    return latest_per_key(rows, keys, keys)


class KeyedTable:
    """A single-writer table with one row per non-null key, stored as a ``base`` snapshot plus later ``changes``.

    ``merge`` reduces each key's rows to one. It must be commutative and associative, like keeping the latest row or
    summing, so that the result does not depend on arrival order or batch boundaries.
    Upserted rows replace the seeded row with the same key, or are merged with it if ``accumulate`` is set.

    An upsert writes only its own batch, regardless of table size. Every ``fold_every`` batches, a minor compaction
    merges them into one segment under ``folds``. Segments of the same level are merged like carries in a binary
    counter, so after n minor compactions a read scans O(log n) segments and each row has been rewritten O(log n)
    times. :meth:`compact` runs a major compaction, merging everything into the base. If ``index`` columns are given,
    the base and segments are bucketed by them so that :meth:`rows_for` can prune buckets. Index columns must be
    functionally dependent on the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: MergeFunction,
        accumulate: bool = False,
        fold_every: int = 100,
        index: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._accumulate = accumulate
        self._fold_every = fold_every
        self._index = list(index)
        self._bases = BatchLog(spark, f"{path}/base", schema)
        self._folds = BatchLog(spark, f"{path}/folds", schema)

    def exists(self) -> bool:
        """Return whether anything has been seeded or upserted. Until then, reads return no rows."""
        return bool(self._bases.labels()) or self.has_changes()

    def has_changes(self) -> bool:
        """Return whether any batch has been upserted since the base snapshot was written."""
        base_generation, generation = self._generations()
        return generation > base_generation or bool(self._log(generation).labels())

    def merge(self, rows: DataFrame) -> DataFrame:
        """Reduce rows to one per key using this table's merge function."""
        return self._merge(rows, self.keys).select(rows.columns)

    def seed(self, rows: DataFrame) -> None:
        """Write the initial base snapshot unless one exists. Keys must be unique; missing columns read as null."""
        if not self._bases.labels():
            self._file(self._bases, rows, 0)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Merge a batch into the table, matching columns by name. Replaying the last batch is a no-op."""
        base_generation, generation = self._generations()
        labels = self._log(generation).labels()
        if label in labels or label in self._log(generation - 1):
            return
        if len(labels) >= self._fold_every:
            superseded_labels = set(
                _get_active_compactions(base_generation, generation)
            ) - set(_get_active_compactions(base_generation, generation + 1))
            compaction_df = _union_by_name(
                self._log(generation).read(),
                *map(self._folds.read, sorted(superseded_labels)),
            )
            generation += 1
            self._file(self._folds, self.merge(compaction_df), generation)
        self._log(generation).append(self.merge(rows), label)

    def compact(self) -> None:
        """Write the current rows as a new base snapshot."""
        if self.has_changes():
            self._file(self._bases, self.read(), self._generations()[1] + 1)

    def read(self) -> DataFrame:
        """Return the current rows. The base is not shuffled if ``accumulate`` is off and there are few changes."""
        changed_df = self.changed_rows()
        base_labels = self._bases.labels()
        if not base_labels:
            return changed_df
        base_df = self._bases.read(base_labels[-1])
        changed_keys = changed_df.select(self.keys)
        if self._accumulate:
            return self.merge(changed_df.unionByName(base_df))
        if base_labels[-1] != _SEED_LABEL:
            # Unlike seeded rows, compacted rows may be newer than a late-arriving change.
            changed_df = self.merge(
                changed_df.unionByName(
                    base_df.join(changed_keys, self.keys, "left_semi")
                )
            )
        return changed_df.unionByName(
            base_df.join(changed_keys, self.keys, "left_anti")
        )

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Look up current rows by index columns, or by key if there is no index. Only matching rows are merged."""
        base_generation, generation = self._generations()
        join_keys = self._index or self.keys
        uncompacted_df = self._log(generation).read()
        lookup_df = lookup_df.select(
            *(
                F.col(name).cast(uncompacted_df.schema[name].dataType)
                for name in join_keys
            )
        )
        segments = (
            self._folds.read_matching(label, lookup_df)
            for label in _get_active_compactions(base_generation, generation)
        )
        versions = _union_by_name(
            self._bases.read_matching(
                _format_generation_label(base_generation), lookup_df
            ),
            *segments,
            uncompacted_df,
        )
        return self.merge(versions.join(lookup_df.distinct(), join_keys, "left_semi"))

    def seeded_rows(self) -> DataFrame:
        """Return the rows the table was seeded with."""
        return self._bases.read(_SEED_LABEL)

    def changed_rows(self) -> DataFrame:
        """Return the merged result of all upserts since the base snapshot."""
        base_generation, generation = self._generations()
        change_log = self._log(generation)
        segment_labels = _get_active_compactions(base_generation, generation)
        versions = _union_by_name(
            change_log.read(), *map(self._folds.read, segment_labels)
        )
        return (
            self.merge(versions)
            if len(change_log.labels()) + len(segment_labels) > 1
            else versions
        )

    def _generations(self) -> tuple[int, int]:
        """Return the generations of the base and the active change log. Each minor or major compaction starts a new one."""
        base_generation = int(max(self._bases.labels(), default=_SEED_LABEL))
        return base_generation, max([base_generation, *map(int, self._folds.labels())])

    def _log(self, generation: int) -> BatchLog:
        return BatchLog(
            self._spark,
            f"{self._path}/changes/{_format_generation_label(generation)}",
            self._schema,
        )

    def _file(self, target: BatchLog, rows: DataFrame, generation: int) -> None:
        num_buckets = (
            min(max(rows.count() // _ROWS_PER_BUCKET, _LEAST_BUCKETS), _MOST_BUCKETS)
            if self._index
            else 1
        )
        target.append(
            rows, _format_generation_label(generation), self._index, num_buckets
        )


def _format_generation_label(generation: int) -> str:
    return f"{generation:06d}"


def _get_active_compactions(base_generation: int, generation: int) -> list[str]:
    """Return the segment labels covering all changes up to ``generation``, one per set bit of the compaction count."""
    count = generation - base_generation
    return [
        _format_generation_label(base_generation + (count >> bit << bit))
        for bit in range(count.bit_length())
        if count >> bit & 1
    ]


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
