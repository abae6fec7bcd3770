"""Streaming aggregates must not depend on arrival order, micro-batch boundaries or crashes."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from cinelake.operators.catalogue import deduplicate_catalogue
from cinelake.operators.changes import extract_table_changes
from cinelake.operators.reviews import extract_message_reviews
from cinelake.operators.terms import get_word_list
from cinelake.plans import changes_sql, replication_sql, review_feed_sql
from cinelake.schemas import CDC_MESSAGE_SCHEMA, REVIEW_MESSAGE_SCHEMA, REVIEW_METADATA
from cinelake.sinks.keyed_table import KeyedTable
from cinelake.sources.tables import read_table, stream_parquet
from cinelake.streaming import monitors, totals
from cinelake.streaming.batches import write_stream_to_parquet
from cinelake.streaming.frequent_terms import track_frequent_terms
from cinelake.streaming.pairing import (
    METADATA_COLUMNS,
    maintain_review_metadata_join,
    join_reviews_with_metadata,
)
from tests.builders import (
    START_TIME,
    URL,
    FileStreamFeeder,
    timestamp_at,
    make_cdc_event,
    make_cdc_messages,
    make_review_frame,
    review_messages,
    make_words_df,
)
from tests.support import assert_matches_sql, crash_after, collect_sorted_rows


def table_counts(messages, load_table, path):
    return monitors.count_table_changes(messages, path)


def movie_ratings(messages, load_table, path):
    return totals.maintain_movie_ratings(messages, load_table("movie_essay"), path)


def window_records(messages, load_table, path):
    return monitors.record_window_metrics(extract_message_reviews(messages), path)


def window_counts(messages, load_table, path):
    return monitors.count_windows_with_watermark(
        extract_message_reviews(messages), path, late_seconds=86_400
    )


def running_total(messages, load_table, path):
    return monitors.track_running_total(extract_message_reviews(messages), path)


def revisions(messages, load_table, path):
    return monitors.track_revisions(
        extract_message_reviews(messages), load_table("review_store"), path
    )


def sessions(messages, load_table, path):
    return monitors.track_crawl_sessions(extract_message_reviews(messages), path)


def trending(messages, load_table, path):
    return monitors.track_trending_movies(
        extract_message_reviews(messages),
        deduplicate_catalogue(load_table("movie_detail")),
        path,
    )


def term_counts(messages, load_table, path):
    stop_words = get_word_list(load_table("word_lists"), "stop")
    return totals.maintain_term_counts(
        extract_message_reviews(messages), load_table("review_store"), stop_words, path
    )


SUMMARY_JOB_CASES = {
    table_counts: ("cdc_messages", changes_sql.TABLE_COUNTS),
    movie_ratings: ("cdc_messages", replication_sql.MOVIE_RATINGS),
    window_records: ("review_messages", review_feed_sql.WINDOW_RECORDS),
    window_counts: ("review_messages", review_feed_sql.WINDOW_COUNTS),
    running_total: ("review_messages", review_feed_sql.RUNNING_TOTALS),
    revisions: ("review_messages", review_feed_sql.REVISIONS),
    sessions: ("review_messages", review_feed_sql.CRAWL_SESSIONS),
    trending: ("review_messages", review_feed_sql.TRENDING_MOVIES),
    term_counts: ("review_messages", review_feed_sql.CURRENT_TERM_COUNTS),
}


@pytest.mark.parametrize("job", SUMMARY_JOB_CASES, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, data_dir, tmp_path, monkeypatch, job
):
    source, expected_sql = SUMMARY_JOB_CASES[job]
    feeder = FileStreamFeeder(spark, data_dir, source, tmp_path)
    path = str(tmp_path / "job")
    load_table = partial(read_table, spark, data_dir)
    with crash_after(monkeypatch, KeyedTable, "upsert"):
        job(feeder.deliver(2), load_table, path)
    assert_matches_sql(job(feeder.deliver(), load_table, path), data_dir, expected_sql)


def deliver(spark, base_dir, event_seconds, bodies=None):
    """Append a file with one review of the same movie per event time and return a stream of all reviews."""
    frames = [
        make_review_frame(12345, 1, *([body] if body else []))
        for body in bodies or [None] * len(event_seconds)
    ]
    review_messages(spark, frames, event_seconds).coalesce(1).write.mode(
        "append"
    ).parquet(str(base_dir / "source"))
    return extract_message_reviews(
        stream_parquet(spark, str(base_dir / "source"), REVIEW_MESSAGE_SCHEMA)
    )


def seconds_since_start(column):
    return F.unix_millis(column) / 1000 - START_TIME.timestamp()


def test_window_resumes_after_restart_and_closes_at_watermark(spark, tmp_path):
    for event_seconds in ([0, 17.999], [5, 18, 100], [1, 101]):
        counts = monitors.count_windows_with_watermark(
            deliver(spark, tmp_path, event_seconds), str(tmp_path / "job")
        )
    assert collect_sorted_rows(
        counts, seconds_since_start("start_time"), "reviews"
    ) == [(None, 1), (0, 3), (18, 1), (90, 2)]


def test_reviews_over_an_hour_late_are_still_counted(spark, data_dir, tmp_path):
    reviews = extract_message_reviews(
        FileStreamFeeder(spark, data_dir, "review_messages", tmp_path).deliver()
    )
    counts = monitors.count_windows_with_watermark(
        reviews, str(tmp_path / "job"), late_seconds=3600
    )
    assert not counts.filter("start_time IS NULL").isEmpty()
    totals_sql = f"SELECT movieid, sum(reviews)::BIGINT AS reviews FROM ({review_feed_sql.WINDOW_COUNTS}) GROUP BY ALL"
    assert_matches_sql(
        counts.groupBy("movieid").agg(F.sum("reviews").alias("reviews")),
        data_dir,
        totals_sql,
    )


def test_late_review_merges_two_sessions(spark, tmp_path):
    columns = [
        seconds_since_start("first_time"),
        seconds_since_start("last_time"),
        "reviews",
    ]
    separate_sessions = monitors.track_crawl_sessions(
        deliver(spark, tmp_path, [10, 130, 250.001]), str(tmp_path / "job")
    )
    assert collect_sorted_rows(separate_sessions, *columns) == [
        (10, 130, 2),
        pytest.approx((250.001, 250.001, 1)),
    ]
    merged_sessions = monitors.track_crawl_sessions(
        deliver(spark, tmp_path, [200]), str(tmp_path / "job")
    )
    assert collect_sorted_rows(merged_sessions, *columns) == [
        pytest.approx((10, 250.001, 4))
    ]


def test_metadata_join_matches_across_batches_and_crash_without_state_store(
    spark, data_dir, tmp_path, monkeypatch
):
    review_feeder, cdc_feeder = (
        FileStreamFeeder(spark, data_dir, name, tmp_path)
        for name in ("review_messages", "cdc_messages")
    )

    def run_join(num_files):
        metadata = extract_table_changes(
            cdc_feeder.deliver(num_files), REVIEW_METADATA, METADATA_COLUMNS
        )
        return maintain_review_metadata_join(
            extract_message_reviews(review_feeder.deliver(num_files)),
            metadata,
            str(tmp_path / "job"),
        )

    with crash_after(monkeypatch, KeyedTable, "upsert", calls=2):
        run_join(1)
    assert_matches_sql(run_join(None), data_dir, review_feed_sql.METADATA_PAIRS)
    assert not (tmp_path / "job" / "progress" / "state").exists()


def test_watermarked_join_matches_within_ten_minutes_inclusive(spark, tmp_path):
    metadata_rows = [
        {"id": 1, "movieid": "12345", "film_critics_url": url}
        for url in (f"{URL}1/#comments", f"{URL}11/")
    ]
    cdc_messages = make_cdc_messages(
        spark, [make_cdc_event("film_critics", row) for row in metadata_rows]
    )
    cdc_messages.union(cdc_messages).write.parquet(str(tmp_path / "changes"))
    changes = extract_table_changes(
        stream_parquet(spark, str(tmp_path / "changes"), CDC_MESSAGE_SCHEMA),
        REVIEW_METADATA,
    )
    joined = join_reviews_with_metadata(
        deliver(spark, tmp_path, [-600.001, -600, 0, 600, 600.001]),
        changes,
        late_seconds=60,
    )
    assert collect_sorted_rows(
        write_stream_to_parquet(joined, str(tmp_path / "job")),
        "review_offset",
        "change_offset",
    ) == [(1, 0), (2, 0), (3, 0)]


def test_watermarked_join_evicts_expired_state(spark, tmp_path):
    metadata_event = make_cdc_event(
        "film_critics", {"id": 1, "movieid": "12345", "film_critics_url": f"{URL}1/"}
    )
    cdc_rows = [
        ("topic", 0, offset, timestamp_at(seconds), None, metadata_event)
        for offset, seconds in enumerate([0, 9000])
    ]
    spark.createDataFrame(cdc_rows, CDC_MESSAGE_SCHEMA).write.parquet(
        str(tmp_path / "changes")
    )
    changes = extract_table_changes(
        stream_parquet(spark, str(tmp_path / "changes"), CDC_MESSAGE_SCHEMA),
        REVIEW_METADATA,
    )
    joined = join_reviews_with_metadata(
        deliver(spark, tmp_path, [0, 9000]), changes, late_seconds=60
    )
    assert write_stream_to_parquet(joined, str(tmp_path / "job")).count() == 2
    for side in ("left", "right"):
        state = (
            spark.read.format("statestore")
            .option("joinSide", side)
            .load(str(tmp_path / "job" / "progress"))
        )
        assert set(collect_sorted_rows(state, "value.msg_offset")) == {(1,)}


def test_bounded_counters_find_heavy_hitter_that_never_ranks_first_in_a_batch(
    spark, tmp_path
):
    rng, exact_counts = random.Random(2), Counter()
    for batch in range(4):
        terms = (
            ["steady"] * 65
            + [f"passing{batch}"] * 150
            + [f"noise{rng.randrange(400)}" for _ in range(785)]
        )
        exact_counts.update(terms)
        reviews = deliver(spark, tmp_path, [batch], [" ".join([*terms, "the"])])
        frequent_terms = track_frequent_terms(
            reviews,
            make_words_df(spark, "the"),
            str(tmp_path / "job"),
            share=0.06,
            error=0.02,
        )
    ((term, estimate, total),) = collect_sorted_rows(frequent_terms)
    assert (term, total) == ("steady", 4000)
    assert exact_counts[term] - 0.02 * total <= estimate <= exact_counts[term]
