import random
import threading
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cinelake.operators.grouping import (
    BLOCK_COLUMN,
    assign_range_blocks,
    aggregate_preceding,
    lookup_join,
    lookup_join_by_frequency,
    top_n_per_group,
)
from cinelake.workspace import (
    discarding_intermediates,
    materialize,
    run_concurrently,
    shared_folder,
)
from tests.support import get_physical_plan, collect_sorted_rows


def test_blockwise_aggregation_matches_window_aggregation(spark, like_a_cluster):
    rng = random.Random(1)
    keys = [rng.choice(["hot", "hot", str(rng.randrange(9))]) for _ in range(600)]
    input_rows = [
        (key, n * n, rng.choice([None, *range(9)])) for n, key in enumerate(keys)
    ]
    input_df = spark.createDataFrame(input_rows, "key string, place bigint, value int")
    blocks_df = assign_range_blocks(input_df, ["key"], ["place"])
    aggregated_df = aggregate_preceding(
        blocks_df,
        ["key"],
        ["place"],
        total=(F.sum, F.col("value")),
        high=(F.max, F.col("value")),
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert collect_sorted_rows(aggregated_df.drop(BLOCK_COLUMN)) == collect_sorted_rows(
        input_df,
        "*",
        F.sum("value").over(preceding_window),
        F.max("value").over(preceding_window),
    )
    assert blocks_df.filter("key = 'hot'").select(BLOCK_COLUMN).distinct().count() >= 5


def test_top_n_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_group(
            spark.range(100).withColumn("key", F.col("id") % 2), ["key"], ["id"], 3
        )
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_lookup_join_uses_skew_join_against_own_aggregate(
    spark, like_a_cluster, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        }
    )
    skewed_key = F.when(F.col("id") > 99, 7).otherwise(F.nullif("id", F.lit(0)))
    facts_df = spark.range(50_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 49_999
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 1_000_000])
def test_lookup_join_by_frequency_matches_left_join_for_any_broadcast_size(
    spark, like_a_cluster, broadcast_bytes
):
    facts_df = spark.range(3_000).withColumn(
        "key", F.nullif(F.floor(F.sqrt("id")), F.lit(9)).cast("string")
    )
    lookup_df = materialize(
        facts_df.dropna().groupBy("key").count().filter("count > 5"), "counts"
    )
    joined_df = lookup_join_by_frequency(
        facts_df, lookup_df, "key", "count", broadcast_bytes
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", "left")
    )
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (
        broadcast_bytes < 1_000_000
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_cleanup_removes_only_intermediates_created_in_context(spark):
    existing_df = materialize(spark.range(3), "earlier")
    with discarding_intermediates(spark):
        run_concurrently(spark, lambda: materialize(existing_df, "passing"))
        assert list(Path(shared_folder(spark)).glob("passing-*"))
    assert not list(Path(shared_folder(spark)).glob("passing-*"))
    assert existing_df.count() == 3


def test_actions_run_concurrently_and_propagate_exceptions(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
