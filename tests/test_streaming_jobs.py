"""Test ingestion jobs with out-of-order batches, stops, crashes and restarts."""

import json
import threading
import time
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from cinelake.jobs import Lake
from cinelake.operators.terms import get_word_list
from cinelake.plans import changes_sql, keywords_sql, replication_sql, reviews_sql
from cinelake.plans.replication import LOAD_TIME
from cinelake.schemas import (
    CDC_MESSAGE_SCHEMA,
    COMMENTS,
    MESSAGE_POSITION_COLUMNS,
    REPLICATED_TABLES,
    REVIEW_METADATA,
    SAVED_OFFSET_SCHEMA,
)
from cinelake.sinks.keyed_table import KeyedTable
from cinelake.sinks.stores import OffsetLedger
from cinelake.sources.tables import (
    read_replicated_tables,
    read_table,
    stream_parquet,
    stream_table,
)
from cinelake.streaming.replication import (
    CONSUMER_GROUP,
    Replica,
    backfill,
    catch_up,
    replicate,
)
from cinelake.streaming.snapshots import publish_snapshot, build_snapshot_messages
from tests.builders import FileStreamFeeder, make_cdc_event, make_cdc_messages, table
from tests.support import assert_matches_sql, crash_after, collect_sorted_rows, run_sql


def count_expected_reviews(data_dir):
    return run_sql(data_dir, reviews_sql.MESSAGE_REVIEWS).num_rows


def test_replication_recovers_from_failed_write(spark, data_dir, tmp_path, monkeypatch):
    feeder = FileStreamFeeder(spark, data_dir, "cdc_messages", tmp_path, files=2)
    target_path = str(tmp_path / "replica")
    saved_offsets = read_table(spark, data_dir, "saved_offsets")
    replica = Replica(spark, target_path).seed(
        {COMMENTS.name: read_table(spark, data_dir, COMMENTS.name)}, saved_offsets
    )
    with crash_after(monkeypatch, KeyedTable, "upsert"):
        replicate(feeder.deliver(1), target_path, load_time=LOAD_TIME)
    assert collect_sorted_rows(replica.ledger.read()) == collect_sorted_rows(
        saved_offsets
    )

    replicate(feeder.deliver(), target_path, load_time=LOAD_TIME)
    assert_matches_sql(
        replica.read(COMMENTS.name), data_dir, replication_sql.COMMENTS_AFTER_PENDING
    )
    assert_matches_sql(replica.ledger.read(), data_dir, replication_sql.UPDATED_LEDGER)
    join_keys = changes_sql.POSITION_COLUMNS
    pending_sql = f"({changes_sql.ROUTES}) SEMI JOIN ({changes_sql.PENDING_MESSAGES}) USING ({join_keys})"
    assert_matches_sql(
        replica.quarantine.read().select(*MESSAGE_POSITION_COLUMNS, "reason"),
        data_dir,
        f"""SELECT {join_keys}, outcome AS reason FROM {pending_sql}
            WHERE reason IN ('malformed', 'unknown_table', 'bad_key')""",
    )
    loads_by_table = (
        replica.batch_counts.read().filter("outcome = 'load'").groupBy("table_name")
    )
    assert_matches_sql(
        loads_by_table.agg(F.sum("changes").alias("changes")),
        data_dir,
        f"""SELECT table_name, count(*) AS changes FROM {pending_sql} JOIN cdc_messages USING ({join_keys})
            WHERE outcome = 'load' GROUP BY ALL""",
    )


def test_backfill_is_idempotent_and_quarantines_invalid_keys(spark, tmp_path):
    events = [
        make_cdc_event("movie_essay", {"id": key, "comment": text})
        for key, text in [(1, "a"), ("x", "b"), (1, None)]
    ]
    messages = make_cdc_messages(
        spark, [*events, make_cdc_event("doulist", {"id": None})]
    )
    first = backfill(messages, str(tmp_path), COMMENTS, "first", LOAD_TIME)
    assert collect_sorted_rows(first.quarantine.read(), "msg_value", "reason") == [
        (events[1], "bad_key")
    ]
    second = backfill(messages, str(tmp_path), COMMENTS, "second", LOAD_TIME)
    assert collect_sorted_rows(second.read(COMMENTS.name), "id", "comment") == [
        (1, None)
    ]
    assert collect_sorted_rows(second.quarantine.read(), "msg_value", "reason") == [
        (events[1], "bad_key")
    ]


def test_catch_up_limits_batch_size_and_recovers_from_crash_as_messages_arrive(
    spark, tmp_path, monkeypatch
):
    events = [
        make_cdc_event("movie_essay", {"id": key, "comment": str(n)})
        for n, key in enumerate([9, 1, "x", 2, 1, 3])
    ]
    messages = make_cdc_messages(spark, [*events, None])
    target_path = str(tmp_path)
    messages = messages.union(messages).withColumn(
        "msg_offset", 10 * F.col("msg_offset")
    )
    saved_offsets = spark.createDataFrame(
        [(CONSUMER_GROUP, "topic-0", "5")], SAVED_OFFSET_SCHEMA
    )
    assert collect_sorted_rows(
        catch_up(messages, target_path, saved_offsets, limit=2, batches=1)
    ) == [(1, "topic", 0, 2, 1, 10, 21)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(OffsetLedger, "advance", lambda *_: 1 / 0)
        catch_up(messages.filter("msg_offset < 40"), target_path, limit=2)

    batch_stats = catch_up(messages, target_path, limit=2).drop(
        "topic", "msg_partition"
    )
    assert collect_sorted_rows(batch_stats) == [
        (1, 2, 1, 10, 21),
        (2, 2, 2, 30, 41),
        (3, 2, 1, 50, 61),
    ]
    replica = Replica(spark, target_path)
    assert collect_sorted_rows(replica.read(COMMENTS.name), "id", "comment") == [
        (1, "4"),
        (2, "3"),
        (3, "5"),
    ]
    assert collect_sorted_rows(replica.quarantine.read(), "msg_offset", "reason") == [
        (20, "bad_key")
    ]
    assert collect_sorted_rows(replica.ledger.read(), "next_offset") == [("61",)]


def test_new_stream_resumes_from_catch_up_offsets(spark, tmp_path):
    messages = make_cdc_messages(
        spark, [make_cdc_event("movie_essay", {"id": n}) for n in range(3)]
    )
    target_path = str(tmp_path / "replica")
    catch_up(messages, target_path, limit=2, batches=1)
    messages.write.parquet(str(tmp_path / "log"))
    replica = replicate(
        stream_parquet(spark, str(tmp_path / "log"), CDC_MESSAGE_SCHEMA), target_path
    )
    assert collect_sorted_rows(replica.batch_counts.read(), "changes") == [(1,), (2,)]


def test_replica_bootstrapped_from_snapshot_matches_source(spark, data_dir, tmp_path):
    source_tables = read_replicated_tables(spark, data_dir)
    published = publish_snapshot(source_tables, str(tmp_path / "topics"))
    assert (
        published.groupBy(*MESSAGE_POSITION_COLUMNS)
        .count()
        .filter("count > 1 OR msg_offset < 0")
        .isEmpty()
    )
    replica = replicate(
        stream_parquet(spark, str(tmp_path / "topics"), CDC_MESSAGE_SCHEMA),
        str(tmp_path / "replica"),
    )
    for spec in REPLICATED_TABLES:
        assert collect_sorted_rows(
            replica.read(spec.name), *spec.payload_columns
        ) == collect_sorted_rows(source_tables[spec.name], *spec.payload_columns)


def test_snapshot_values_are_serialized_as_json_compatible_types(spark):
    row = {"id": -1, "comment_rate": float("nan"), "comment_time": date(1969, 12, 31)}
    row |= {
        "created_time": datetime(1970, 1, 1, 7, 59, 59, 999_500),
        "updated_time": datetime(2024, 3, 10, 10, 30),
    }
    message = build_snapshot_messages(
        {"film_critics": table(spark, REVIEW_METADATA, [row])}, "a-b", "c"
    ).first()
    payload = {
        "id": -1,
        "comment_time": -1,
        "created_time": -1,
        "updated_time": 1_710_037_800_000,
    }
    assert json.loads(message.msg_value) == {
        "schema": {"name": "a_b.c.film_critics.Value"},
        "payload": dict.fromkeys(REVIEW_METADATA.columns) | payload,
    }
    assert (message.topic, json.loads(message.msg_key)) == (
        "a-b.c.film_critics",
        {"payload": {"id": -1}},
    )
    assert message.msg_partition >= 0 and message.msg_offset >= 0


def test_lake_refresh_is_idempotent(spark, data_dir, tmp_path):
    lake = Lake(spark, str(tmp_path))
    stop_words = get_word_list(read_table(spark, data_dir, "word_lists"), "stop")
    seed_tables = {COMMENTS.name: read_table(spark, data_dir, COMMENTS.name)}
    lake.replica.seed(seed_tables, read_table(spark, data_dir, "saved_offsets"))
    lake.reviews.seed(read_table(spark, data_dir, "review_store"))
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("cdc_messages", "review_messages")
    ]
    lake.refresh(*streams, stop_words)
    assert_matches_sql(
        lake.refresh(*streams, stop_words), data_dir, keywords_sql.KEYWORDS_AFTER_FEEDS
    )
    assert lake.replica.batch_counts.read().select("batch").distinct().count() == 1
    assert collect_sorted_rows(lake.reviews.read().agg(F.sum("deliveries"))) == [
        (count_expected_reviews(data_dir),)
    ]
