"""Tests for catch-up read efficiency and batching of irregular logs. All messages are synthetic."""

from pyspark.sql import functions as F

from cinelake.operators.changes import route_changes
from cinelake.schemas import CDC_MESSAGE_SCHEMA, COMMENTS
from cinelake.streaming.replication import Replica, catch_up
from cinelake.workspace import discarding_intermediates
from tests.builders import START_TIME, make_cdc_event, make_cdc_messages
from tests.support import recorded_stages, collect_sorted_rows


def test_each_batch_reads_only_its_own_backlog_rows(spark, tmp_path):
    num_messages = 2000
    make_cdc_messages(spark, [None] * num_messages).write.parquet(str(tmp_path / "log"))
    log_df = spark.read.parquet(str(tmp_path / "log"))
    with recorded_stages(spark) as stages:
        batch_stats_df = catch_up(log_df, str(tmp_path / "replica"), limit=500)
    assert collect_sorted_rows(batch_stats_df, "batch", "messages") == [
        (batch, 500) for batch in range(1, 5)
    ]
    # Each message is read five times: once from the log, twice for row numbering, once for batch sizing and once for loading.
    assert sum(stage.inputRecords() for stage in stages) // num_messages == 5


def test_materializes_only_requested_batches(spark, stored_files, tmp_path):
    catch_up(
        make_cdc_messages(spark, [None] * 5),
        str(tmp_path / "replica"),
        limit=2,
        batches=1,
    )
    assert [
        batch_dir.name for batch_dir in tmp_path.glob("shared/backlog*/batch=*")
    ] == ["batch=1"]


def test_computes_batch_counts_and_offsets_in_single_pass(spark, tmp_path):
    replica = Replica(spark, str(tmp_path))
    routed_df = route_changes(make_cdc_messages(spark, [None] * 3))
    with recorded_stages(spark) as stages:
        replica.apply(routed_df, "first", group="g")
    assert sum(stage.inputRecords() > 0 for stage in stages) == 1
    assert collect_sorted_rows(replica.batch_counts.read()) == [
        ("first", None, "tombstone", 3)
    ]
    assert collect_sorted_rows(replica.ledger.read()) == [("g", "topic-0", "3")]


def test_batching_handles_offset_gaps_duplicates_and_null_positions(
    spark, like_a_cluster, tmp_path
):
    comment_event = make_cdc_event("movie_essay", {"id": 1, "comment": None})
    large_offset = 2**60
    input_rows = [
        ("t", 0, offset, comment_event)
        for offset in (-1, 40, 41, large_offset, large_offset + 1)
    ]
    input_rows += [
        ("t", 0, 40, None),
        ("t", None, 7, "{"),
        (None, 0, None, None),
        (None, 0, 5, comment_event),
    ]
    log_df = spark.createDataFrame(
        [(*position, START_TIME, None, value) for *position, value in input_rows * 2],
        CDC_MESSAGE_SCHEMA,
    )
    assert collect_sorted_rows(catch_up(log_df, str(tmp_path), group="g", limit=3)) == [
        (1, None, 0, 2, 1, 5, 6),
        (1, "t", None, 1, 0, 7, 8),
        (1, "t", 0, 3, 2, -1, 41),
        (2, "t", 0, 3, 3, 41, large_offset + 2),
    ]
    replica = Replica(spark, str(tmp_path))
    batch_totals_df = replica.batch_counts.read().groupBy("batch").agg(F.sum("changes"))
    assert collect_sorted_rows(batch_totals_df) == [
        ("catch-up-g-1-6", 6),
        ("catch-up-g-2-3", 3),
    ]
    assert collect_sorted_rows(
        replica.tables[COMMENTS.name].read(), "id", "msg_offset"
    ) == [(1, large_offset + 1)]


def test_empty_backlog_or_batch_persists_no_state(spark, stored_files, tmp_path):
    empty_df = make_cdc_messages(spark, [])
    target_path = str(tmp_path / "replica")
    with discarding_intermediates(spark):
        assert collect_sorted_rows(catch_up(empty_df, target_path)) == []
    assert not list((tmp_path / "shared").iterdir())
    replica = Replica(spark, target_path)
    replica.apply(route_changes(empty_df), "first", group="g")
    assert not replica.batch_counts.exists() and not replica.ledger.has_advanced()
