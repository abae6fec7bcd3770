"""Per-key DataFrame operations that stay parallel under heavy key skew."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.workspace import materialize

BLOCK_COLUMN = "block"

_HASH_ENTRY_BYTES = 48


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null. Unlike ``dropna``, this filter is pushed down to the scan."""
    return rows.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a one-based ``rank``.

    Spark applies this limit in each task before the shuffle (for counts up to 1,000), so only each task's top rows
    of a large group are shuffled.
    """
    # Spark sorts fastest when the first eight bytes of the first key distinguish the groups.
    partition_by = [F.xxhash64(*keys), *keys] if len(keys) > 1 else keys
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= count)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``."""
    return top_n_per_group(rows, keys, [F.desc(name) for name in version], 1).drop(
        "rank"
    )


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all non-key columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(name).alias(label_col), "*")
            for name, df in dfs_by_name.items()
        ),
    )


def explode_both_directions(left_col: str, right_col: str) -> Column:
    """Return a generator expression that emits two rows: the original column pair and the swapped pair."""
    return F.inline(
        F.array(
            F.struct(left_col, right_col),
            F.struct(
                F.col(right_col).alias(left_col), F.col(left_col).alias(right_col)
            ),
        )
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup table with few rows per key. Null keys never match.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions, but only when both
    sides come directly from a shuffle. A table just grouped by the join key would skip its shuffle and disable skew
    join handling. Null-safe equality partitions differently from grouping, which keeps it enabled.
    """
    lookup = lookup.filter(F.col(key).isNotNull()).withColumnRenamed(key, "_key")
    return rows.join(lookup, F.col(key).eqNullSafe(F.col("_key")), how).drop("_key")


def lookup_join_by_frequency(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    frequency_col: str,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Left-join ``rows`` on a string key to a materialized lookup table of numeric columns, including ``frequency_col``.

    The most frequent keys are broadcast, up to ``broadcast_bytes``. Only rows with the remaining keys are shuffled;
    for words, that is a small fraction regardless of the lookup table's size.
    """
    bucket = F.floor(F.log2(frequency_col))
    entry_bytes = F.octet_length(key) + 8 * len(lookup.columns) + _HASH_ENTRY_BYTES
    bucket_sizes = sorted(
        lookup.groupBy(bucket).agg(F.sum(entry_bytes)).collect(), reverse=True
    )
    num_broadcast_buckets = sum(
        total <= broadcast_bytes
        for total in accumulate(size for _, size in bucket_sizes)
    )
    if num_broadcast_buckets == len(bucket_sizes):
        return rows.join(F.broadcast(lookup), key, "left")
    is_frequent = bucket > bucket_sizes[num_broadcast_buckets][0]
    frequent_lookup = F.broadcast(lookup.filter(is_frequent))
    infrequent_rows = lookup_join(
        rows.join(frequent_lookup, key, "left_anti"),
        lookup.filter(~is_frequent),
        key,
        "left",
    )
    return rows.join(frequent_lookup, key).unionByName(infrequent_rows)


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row.

    Spark inlines a plain column's expression into every filter that it pushes down; it cannot push past a generator.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def assign_range_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into similarly sized blocks, adding a ``block`` id that ascends with ``order_by`` per key."""
    partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the result to keep them stable across reads.
    return materialize(partitioned, "blocks")


def aggregate_preceding(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregations: tuple[Callable[[str], Column], Column]
) -> DataFrame:
    """For each row, aggregate all preceding rows with the same key; null for a key's first row.

    ``blocks`` is the result of :func:`assign_range_blocks` or a subset of its rows. Each keyword maps a new column name
    to ``(F.sum | F.min | F.max, expr)``. An ordinary window would sort all of a key's rows in one task. Here each task
    processes one block, preceded by a single summary row that aggregates all earlier blocks.
    """

    def apply_running_aggregates(
        df: DataFrame, partition_by: Sequence[str], sort_by: Sequence[Column | str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregations.items()
            }
        )

    values = blocks.withColumns(
        {name: expr for name, (_, expr) in aggregations.items()}
    )
    block_totals = values.groupBy(*keys, BLOCK_COLUMN).agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items())
    )
    # This window processes one row per block, and there are no more blocks than shuffle partitions.
    summaries = (
        apply_running_aggregates(block_totals, keys, [BLOCK_COLUMN])
        .dropna(how="all", subset=list(aggregations))
        .withColumn("_head", F.lit(True))
    )
    with_summaries = values.unionByName(summaries, allowMissingColumns=True)
    return (
        apply_running_aggregates(
            with_summaries, [*keys, BLOCK_COLUMN], [F.desc("_head"), *order_by]
        )
        .filter(F.col("_head").isNull())
        .drop("_head")
    )
