"""Comment activity over time and audience size metrics.

Comments are pre-aggregated to one row per movie and day or year, so each per-movie window partition is bounded by the
date range regardless of comment volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.movies import list_entries, parse_stars
from cinelake.operators.grouping import (
    assign_range_blocks,
    aggregate_preceding,
    lookup_join,
    filter_not_null,
)

# Sketches keep up to 2**14 entries, for a standard error of about 0.8%.
SKETCH_BITS = 14


def comment_percentile_dates(
    comments: DataFrame, percents: Sequence[int] = (10, 20, 30, 40, 50, 60, 100)
) -> DataFrame:
    """Return the date on which each movie reached each given percentage of its dated comments."""
    movie_window = Window.partitionBy("movieid")
    daily_counts = (
        filter_not_null(comments, "movieid", "comment_time")
        .groupBy("movieid", "comment_time")
        .count()
    )
    daily_counts = daily_counts.withColumns(
        {
            "comments_by_then": F.sum("count").over(
                movie_window.orderBy("comment_time")
            ),
            "total": F.sum("count").over(movie_window),
            "first_day": F.min("comment_time").over(movie_window),
        }
    )
    threshold = F.col("percent") * F.col("total")
    running_total = F.col("comments_by_then")
    crosses_threshold = (100 * running_total >= threshold) & (
        100 * (running_total - F.col("count")) < threshold
    )
    return (
        daily_counts.withColumn("percent", F.explode(F.lit(list(percents))))
        .filter(crosses_threshold)
        .select(
            "movieid",
            "percent",
            F.col("comment_time").alias("reached_date"),
            "comments_by_then",
            F.datediff("comment_time", "first_day").alias("days_from_first"),
        )
    )


def detect_comment_bursts(
    comments: DataFrame, lookback_days: int = 28, factor: int = 5, min_comments: int = 5
) -> DataFrame:
    """Find days when a movie's comments exceed ``factor`` times its daily mean over the previous ``lookback_days``."""
    daily_counts = (
        filter_not_null(comments, "movieid", "comment_time")
        .groupBy("movieid", F.col("comment_time").alias("burst_date"))
        .agg(
            F.count("*").alias("comments"),
            F.count_distinct("user_url").alias("accounts"),
            F.count_if(parse_stars().isin(1, 5)).alias("extreme"),
        )
    )
    lookback_window = (
        Window.partitionBy("movieid")
        .orderBy(F.unix_date("burst_date"))
        .rangeBetween(-lookback_days, -1)
    )
    comment_count = F.col("comments")
    return (
        daily_counts.withColumn(
            "prior_comments", F.zeroifnull(F.sum(comment_count).over(lookback_window))
        )
        .filter(
            (comment_count >= min_comments)
            & (lookback_days * comment_count > factor * F.col("prior_comments"))
        )
        .withColumn("extreme_share", F.col("extreme") / comment_count)
        .select(
            "movieid",
            "burst_date",
            "comments",
            "prior_comments",
            "accounts",
            "extreme_share",
        )
    )


def genre_year_summary(comments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate comments, distinct accounts and mean stars by genre and comment year, with subtotals and a grand total.

    A plain cube would count a comment once per genre in the totals. Instead, every movie also gets an empty-string
    sentinel genre that represents all genres; year 0 represents all years.
    """
    movies = _get_movie_genres(catalogue).withColumn(
        "genres", F.array_append("genres", "")
    )
    genre_comments = lookup_join(
        filter_not_null(comments, "movieid", "comment_time"), movies, "movieid"
    ).select(
        F.explode("genres").alias("genre"),
        F.year("comment_time").alias("year"),
        "user_url",
        parse_stars().alias("stars"),
    )
    summary = genre_comments.groupingSets(
        [["genre", "year"], ["genre"]], "genre", "year"
    ).agg(
        F.count("*").alias("comments"),
        F.count_distinct("user_url").alias("accounts"),
        F.avg("stars").alias("mean_stars"),
    )
    by_genre = F.col("genre") != ""
    by_year = F.col("year").isNotNull()
    level = (
        F.when(by_genre & by_year, "genre_year")
        .when(by_genre, "genre")
        .when(by_year, "year")
        .otherwise("all")
    )
    return summary.select(
        level.alias("level"),
        "genre",
        F.zeroifnull("year").alias("comment_year"),
        "comments",
        "accounts",
        "mean_stars",
    )


def estimate_yearly_audience(comments: DataFrame) -> DataFrame:
    """Estimate each movie's yearly and cumulative distinct commenters by merging HyperLogLog sketches."""
    yearly_sketches = (
        filter_not_null(comments, "movieid", "user_url", "comment_time").groupBy(
            "movieid", F.year("comment_time").alias("comment_year")
        )
        # Hash the URL first because sketches ignore empty strings.
        .agg(
            F.count("*").alias("comments"),
            F.hll_sketch_agg(F.xxhash64("user_url"), SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("movieid").orderBy("comment_year")
    )
    return yearly_sketches.select(
        "movieid",
        "comment_year",
        "comments",
        F.hll_sketch_estimate("sketch").alias("accounts"),
        F.hll_sketch_estimate(cumulative_sketch).alias("accounts_so_far"),
    )


def estimate_genre_overlap(comments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimate the intersection and union sizes of each genre pair's accounts, using one theta sketch per genre.

    Accounts are never self-joined or shuffled. After one pass over the comments, the cost is linear in the output size.
    """
    sketches = (
        lookup_join(
            filter_not_null(comments, "movieid", "user_url"),
            _get_movie_genres(catalogue),
            "movieid",
        )
        .select(
            F.xxhash64("user_url").alias("account"), F.explode("genres").alias("genre")
        )
        .groupBy("genre")
        .agg(F.theta_sketch_agg("account", SKETCH_BITS).alias("sketch"))
    )
    indexed = aggregate_preceding(
        assign_range_blocks(sketches, [], ["genre"]),
        [],
        ["genre"],
        before=(F.sum, F.lit(1)),
    )
    left = indexed.select("genre", "sketch", F.zeroifnull("before")).toDF(
        "genre_a", "sketch_a", "number"
    )
    preceding_indices = F.explode(F.sequence(F.lit(0), F.col("before") - 1))
    right = indexed.select("genre", "sketch", preceding_indices).toDF(
        "genre_b", "sketch_b", "number"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", SKETCH_BITS)
    )
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")),
        union_size,
    )
    return left.join(right, "number").select(
        "genre_a",
        "genre_b",
        intersection_size.alias("shared_accounts"),
        union_size.alias("either_accounts"),
    )


def _get_movie_genres(catalogue: DataFrame) -> DataFrame:
    return catalogue.select("movieid", list_entries("genres").alias("genres")).filter(
        F.size("genres") > 0
    )
