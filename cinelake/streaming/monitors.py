"""Streaming aggregations over the review and change streams.

Each job reduces a micro-batch to mergeable partial aggregates and upserts them into a table under ``path``. Except
in :func:`count_windows_with_watermark`, that table replaces Spark's state store, so memory use does not grow over time
and late messages are always counted. Every job returns its result as of the last batch.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.times import floor_to_interval, seconds_between, add_seconds
from cinelake.operators.changes import parse_changes
from cinelake.operators.grouping import (
    add_up,
    assign_range_blocks,
    aggregate_preceding,
    latest_per_key,
    filter_not_null,
    top_n_per_group,
)
from cinelake.operators.metrics import (
    BATCH_SECONDS,
    WINDOW_SECONDS,
    window_counts,
    window_records,
)
from cinelake.operators.reviews import TOPIC_ORDER
from cinelake.sinks.keyed_table import KeyedTable, MergeFunction
from cinelake.sinks.stores import MetricsStore
from cinelake.streaming.batches import for_each_batch
from cinelake.streaming.journal import RunJournal
from cinelake.workspace import cached, materialize


def count_table_changes(
    messages: DataFrame,
    path: str,
    interval_seconds: int = BATCH_SECONDS,
    every_seconds: float | None = None,
) -> DataFrame:
    """Count change messages per database, table and event-time interval."""

    def count_changes(batch: DataFrame) -> DataFrame:
        table_changes = filter_not_null(parse_changes(batch), "table_name")
        interval = floor_to_interval("msg_time", interval_seconds).alias(
            "interval_start"
        )
        return table_changes.groupBy(interval, "db_name", "table_name").agg(
            F.count("*").alias("changes")
        )

    keys = ["interval_start", "db_name", "table_name"]
    return _aggregate_incrementally(
        messages.select("msg_time", "msg_value"),
        count_changes,
        keys,
        add_up,
        path,
        every_seconds,
    )


def count_windows_with_watermark(
    reviews: DataFrame,
    path: str,
    late_seconds: int = WINDOW_SECONDS,
    every_seconds: float | None = None,
) -> DataFrame:
    """Count reviews per movie and window in Spark's state store, with a watermark delay of ``late_seconds``.

    This is the only job here with a watermark: a count is final once the watermark passes its window. Reviews that
    arrive later go into one extra row per movie with null window bounds, so every review is counted exactly once.
    """
    schema = "movieid string, start_time timestamp, end_time timestamp, reviews bigint"
    spark = reviews.sparkSession
    keep_max_count = partial(latest_per_key, version=["reviews"])
    table = KeyedTable(
        spark, f"{path}/table", schema, ["movieid", "start_time"], keep_max_count
    )
    received_counts = KeyedTable(
        spark, f"{path}/received", "movieid string, reviews bigint", ["movieid"], add_up
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        # Spark commits its state while computing the batch, so materialize it even if it has already been upserted.
        batch_counts = materialize(batch, "counts")
        table.upsert(filter_not_null(batch_counts, "start_time"), label)
        received_counts.upsert(
            batch_counts.filter("start_time IS NULL").select("movieid", "reviews"),
            label,
        )

    counts = window_counts(reviews.withWatermark("msg_time", f"{late_seconds} seconds"))
    received_reviews = reviews.select("movieid", F.lit(1).alias("reviews"))
    for_each_batch(
        counts.unionByName(received_reviews, allowMissingColumns=True),
        process_batch,
        f"{path}/progress",
        every_seconds,
    )
    windows = table.read()
    late_counts = add_up(
        received_counts.read().union(windows.select("movieid", -F.col("reviews"))),
        ["movieid"],
    )
    return windows.unionByName(
        late_counts.filter("reviews > 0"), allowMissingColumns=True
    )


def record_window_metrics(
    reviews: DataFrame, path: str, every_seconds: float | None = None
) -> DataFrame:
    """Store review counts per movie and window as metric records. Late reviews still increment their window."""
    metrics_table = MetricsStore(reviews.sparkSession, path).windows

    def process_batch(batch: DataFrame, label: str) -> None:
        metrics_table.upsert(window_records(window_counts(batch)), label)

    for_each_batch(
        reviews.select("movieid", "msg_time"),
        process_batch,
        f"{path}/progress",
        every_seconds,
    )
    return metrics_table.read()


def track_running_total(
    reviews: DataFrame,
    path: str,
    interval_seconds: int = BATCH_SECONDS,
    every_seconds: float | None = None,
) -> DataFrame:
    """Return the review count and running total for each interval. The overall total is logged after each batch."""
    spark = reviews.sparkSession
    keys = ["interval_start"]
    table = KeyedTable(
        spark, f"{path}/table", "interval_start timestamp, reviews bigint", keys, add_up
    )
    journal = RunJournal(spark, f"{path}/totals")

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            table.upsert(batch.withColumn("reviews", F.lit(1)), label)
            journal.count(label, batch.count())

    interval_starts = reviews.select(
        floor_to_interval("msg_time", interval_seconds).alias("interval_start")
    )
    for_each_batch(interval_starts, process_batch, f"{path}/progress", every_seconds)
    prefix_sums = aggregate_preceding(
        assign_range_blocks(table.read(), [], keys),
        [],
        keys,
        before=(F.sum, F.col("reviews")),
    )
    return prefix_sums.select(
        *keys,
        "reviews",
        (F.zeroifnull("before") + F.col("reviews")).alias("running_total"),
    )


def track_revisions(
    reviews: DataFrame,
    stored_reviews: DataFrame,
    path: str,
    every_seconds: float | None = None,
) -> DataFrame:
    """Count each review's deliveries and versions, and classify it as new, edited or unchanged against the store.

    Review bodies are compared by SHA-256 digest to avoid shuffling or storing them.
    """

    def select_deliveries(batch: DataFrame) -> DataFrame:
        return batch.select(
            "row_key",
            F.sha2("content", 256).alias("digest"),
            F.lit(1).alias("deliveries"),
            F.col("msg_time").alias("first_time"),
            F.col("msg_time").alias("last_time"),
            F.struct(*TOPIC_ORDER).alias("position"),
        )

    def merge(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            *_build_count_and_time_range_aggs("deliveries"),
            F.max("position").alias("position"),
        )

    versions = _aggregate_incrementally(
        reviews, select_deliveries, ["row_key", "digest"], merge, path, every_seconds
    )
    latest_versions = versions.groupBy("row_key").agg(
        *_build_count_and_time_range_aggs("deliveries"),
        F.count("*").alias("versions"),
        F.max_by("digest", "position").alias("digest"),
    )
    stored_digests = stored_reviews.select(
        "row_key", F.coalesce(F.sha2("content", 256), F.lit("")).alias("stored")
    )
    status = F.when(F.col("stored").isNull(), "new").when(
        F.col("stored") == F.col("digest"), "unchanged"
    )
    return latest_versions.join(stored_digests, "row_key", "left").select(
        "row_key",
        "deliveries",
        "versions",
        "first_time",
        "last_time",
        status.otherwise("edited").alias("status"),
    )


def track_crawl_sessions(
    reviews: DataFrame,
    path: str,
    idle_seconds: int = 120,
    every_seconds: float | None = None,
) -> DataFrame:
    """Sessionize each movie's reviews. A crawl session ends after a gap of more than ``idle_seconds``.

    Reviews in the same time bucket of that length always share a session, so the table stores one row per movie and
    bucket. Sessions are derived from those rows, which allows a late review to merge two sessions.
    """

    def assign_time_buckets(batch: DataFrame) -> DataFrame:
        return batch.select(
            "movieid",
            floor_to_interval("msg_time", idle_seconds).alias("slot"),
            F.lit(1).alias("reviews"),
            F.col("msg_time").alias("first_time"),
            F.col("msg_time").alias("last_time"),
        )

    def merge(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(*_build_count_and_time_range_aggs("reviews"))

    buckets = _aggregate_incrementally(
        reviews.select("movieid", "msg_time"),
        assign_time_buckets,
        ["movieid", "slot"],
        merge,
        path,
        every_seconds,
    )
    movie_window = Window.partitionBy("movieid").orderBy("slot")
    with_gaps = buckets.withColumn(
        "gap", seconds_between(F.lag("last_time").over(movie_window), "first_time")
    )
    with_session_ids = with_gaps.withColumn(
        "session", F.count_if(F.col("gap") > idle_seconds).over(movie_window)
    )
    return merge(with_session_ids, ["movieid", "session"]).select(
        "movieid", "first_time", "last_time", "reviews"
    )


def track_trending_movies(
    reviews: DataFrame,
    catalogue: DataFrame,
    path: str,
    window_minutes: int = 5,
    count: int = 10,
    every_seconds: float | None = None,
) -> DataFrame:
    """Rank the top ``count`` movies by distinct reviews in windows of ``window_minutes`` that slide by one minute.

    Each batch updates only the rankings of the windows it affects.
    """
    spark = reviews.sparkSession
    event_keys = ["minute", "movieid", "reviewid"]
    rank_order = [F.desc("reviews"), "movieid"]
    review_events = KeyedTable(
        spark,
        f"{path}/sightings",
        "minute timestamp, movieid string, reviewid string",
        event_keys,
        lambda df, _: df.distinct(),
    )
    # Counts never decrease, so the best entry ever written for a window and rank is also the current one.
    rankings = KeyedTable(
        spark,
        f"{path}/charts",
        "window_start timestamp, place int, movieid string, reviews bigint",
        ["window_start", "place"],
        lambda df, keys: top_n_per_group(df, keys, rank_order, 1).drop("rank"),
    )
    window_start = F.explode(
        F.array(
            *(
                add_seconds("minute", -60 * minute_offset)
                for minute_offset in range(window_minutes)
            )
        )
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            review_events.upsert(batch, label)
            min_time, max_time = batch.agg(
                F.min(F.unix_seconds("minute")), F.max(F.unix_seconds("minute"))
            ).first()
            if min_time is None:
                return
            time_bounds = [
                F.timestamp_seconds(F.lit(bound))
                for bound in (
                    min_time - 60 * window_minutes,
                    max_time + 60 * window_minutes,
                )
            ]
            events_in_range = (
                review_events.read()
                .filter(F.col("minute").between(*time_bounds))
                .withColumn("window_start", window_start)
            )
            affected_windows = (
                batch.select("minute")
                .distinct()
                .select(window_start.alias("window_start"))
            )
            counts = events_in_range.groupBy("window_start", "movieid").agg(
                F.count_distinct("reviewid").alias("reviews")
            )
            ranked = top_n_per_group(
                counts, ["window_start"], rank_order, count
            ).withColumnRenamed("rank", "place")
            rankings.upsert(
                ranked.join(affected_windows, "window_start", "left_semi"), label
            )

    reviews_by_minute = reviews.withColumn(
        "minute", floor_to_interval("msg_time", 60)
    ).select(event_keys)
    for_each_batch(reviews_by_minute, process_batch, f"{path}/progress", every_seconds)
    with_movie_names = rankings.read().join(
        catalogue.select("movieid", "movie_name"), "movieid", "left"
    )
    return with_movie_names.select(
        "window_start", F.col("place").alias("rank"), "movieid", "movie_name", "reviews"
    )


def _aggregate_incrementally(
    stream: DataFrame,
    compute_partials: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    merge: MergeFunction,
    path: str,
    every_seconds: float | None,
) -> DataFrame:
    fields = merge(compute_partials(stream), keys).dtypes
    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields)
    table = KeyedTable(stream.sparkSession, f"{path}/table", schema, keys, merge)
    for_each_batch(
        stream,
        lambda batch, label: table.upsert(compute_partials(batch), label),
        f"{path}/progress",
        every_seconds,
    )
    return table.read()


def _build_count_and_time_range_aggs(count_column: str) -> list[Column]:
    return [
        F.sum(count_column).alias(count_column),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
