"""Incrementally maintain per-movie aggregates over upserted rows.

Each batch adds the contributions of the latest row versions and retracts those of the rows they replace. Only changed
rows are reaggregated, and only the buckets containing them are read.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.movies import parse_stars
from cinelake.operators.changes import (
    PRODUCTION_CAPTURE,
    Capture,
    extract_table_changes,
)
from cinelake.operators.grouping import add_up, latest_per_key, filter_not_null
from cinelake.operators.terms import (
    cut_into_pairs,
    repartition_terms,
    select_review_texts,
    explode_terms,
    drop_stop_words,
)
from cinelake.schemas import COMMENTS, MESSAGE_POSITION_COLUMNS
from cinelake.sinks.keyed_table import KeyedTable
from cinelake.sinks.stores import ReviewStore
from cinelake.streaming.batches import for_each_batch
from cinelake.workspace import materialize, run_concurrently


def maintain_movie_ratings(
    messages: DataFrame,
    comments: DataFrame,
    path: str,
    capture: Capture = PRODUCTION_CAPTURE,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Incrementally update each movie's comment count and mean star rating, starting from the existing ``comments``."""
    spark = messages.sparkSession
    tracked_cols = ["id", "movieid", "comment_rate"]
    schema = "id bigint, movieid string, comment_rate string, topic string, msg_partition int, msg_offset bigint"
    keep_latest = partial(latest_per_key, version=MESSAGE_POSITION_COLUMNS)
    state_table = KeyedTable(
        spark, f"{path}/comments", schema, ["id"], keep_latest, index=["id"]
    )
    schema = "movieid string, comments bigint, rated bigint, stars bigint"
    totals = KeyedTable(
        spark, f"{path}/ratings", schema, ["movieid"], _sum_deltas, accumulate=True
    )

    def compute_deltas(rows: DataFrame) -> DataFrame:
        sign = F.col("sign")
        return filter_not_null(rows, "movieid").select(
            "movieid",
            sign.alias("comments"),
            (sign * parse_stars().isNotNull().cast("int")).alias("rated"),
            (sign * F.zeroifnull(parse_stars())).alias("stars"),
        )

    def extract_changes(batch_df: DataFrame) -> DataFrame:
        return extract_table_changes(batch_df, COMMENTS, tracked_cols, capture).drop(
            "msg_time"
        )

    _maintain_aggregates(
        messages,
        extract_changes,
        comments.select(tracked_cols),
        state_table,
        totals,
        compute_deltas,
        path,
        trigger_seconds,
    )
    return totals.read().select(
        "movieid",
        "comments",
        "rated",
        F.try_divide("stars", "rated").alias("mean_stars"),
    )


def maintain_term_counts(
    reviews: DataFrame,
    initial_df: DataFrame,
    stop_words: DataFrame,
    path: str,
    trigger_seconds: float | None = None,
) -> DataFrame:
    """Update each movie's term counts as reviews are upserted, starting from the reviews in ``initial_df``."""
    spark = reviews.sparkSession
    store = ReviewStore(spark, f"{path}/reviews", indexed=True)
    schema = "movieid string, term string, tf bigint"
    totals = KeyedTable(
        spark,
        f"{path}/terms",
        schema,
        ["movieid", "term"],
        _sum_term_deltas,
        accumulate=True,
    )

    def compute_deltas(rows: DataFrame) -> DataFrame:
        terms_df = explode_terms(cut_into_pairs(select_review_texts(rows, "sign")))
        deltas_df = terms_df.select(
            "movieid", "term", F.col("sign").cast("bigint").alias("tf")
        )
        return drop_stop_words(deltas_df, stop_words)

    _maintain_aggregates(
        reviews,
        store.as_rows,
        initial_df,
        store.table,
        totals,
        compute_deltas,
        path,
        trigger_seconds,
    )
    return totals.read()


def _maintain_aggregates(
    stream_df: DataFrame,
    extract_changes: Callable[[DataFrame], DataFrame],
    initial_df: DataFrame,
    state_table: KeyedTable,
    totals: KeyedTable,
    compute_deltas: Callable[[DataFrame], DataFrame],
    path: str,
    trigger_seconds: float | None,
) -> None:
    """Keep ``totals`` in sync with ``state_table``. ``compute_deltas`` receives rows with a ``sign`` of 1 or -1."""

    def with_sign(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*initial_df.columns, F.lit(sign).alias("sign"))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        changes_df = materialize(extract_changes(batch_df), "changes")
        before_df = materialize(state_table.rows_for(changes_df), "replaced")
        after_df = state_table.merge(before_df.unionByName(changes_df))
        net_changes_df = _sum_deltas(
            with_sign(after_df, 1).unionByName(with_sign(before_df, -1)),
            initial_df.columns,
        )
        # Write totals first: if the job fails between the two writes, the retry skips them and updates the state.
        totals.upsert(compute_deltas(net_changes_df), label)
        state_table.upsert(changes_df, label)

    run_concurrently(
        stream_df.sparkSession,
        lambda: state_table.seed(initial_df),
        lambda: totals.seed(totals.merge(compute_deltas(with_sign(initial_df, 1)))),
    )
    for_each_batch(stream_df, process_batch, f"{path}/progress", trigger_seconds)


def _sum_deltas(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed deltas by key and drop keys whose sums are all zero."""
    sums_df = add_up(rows, keys)
    return sums_df.filter(
        reduce(or_, (F.col(name) != 0 for name in sums_df.columns if name not in keys))
    )


def _sum_term_deltas(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum term deltas, repartitioning first to limit aggregation state because keys rarely repeat within a task."""
    return _sum_deltas(repartition_terms(rows, keys), keys)
