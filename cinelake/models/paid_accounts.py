"""Score accounts by how likely they are to be paid reviewers.

Moderators label only some accounts. A classifier trained on the behaviour of those accounts detects paid reviewers
among the unlabelled ones.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.movies import clean_site_rating, parse_stars
from cinelake.operators.accounts import BAD_RATE
from cinelake.operators.grouping import latest_per_key, lookup_join, filter_not_null
from cinelake.workspace import materialize

FEATURES = (
    "log_posts",
    "mean_abs_gap",
    "extreme_share",
    "bad_movie_share",
    "same_day_company",
    "copied_text_share",
    "mean_log_popularity",
)

# Shorter texts, such as just "great", are often identical by coincidence.
_MIN_COPIED_TEXT_LENGTH = 8


def build_account_features(
    comments: DataFrame, metadata: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Build one row of :data:`FEATURES` for each account that wrote a comment or a long review."""

    def normalize_posts(df: DataFrame, text_col: str, rating: Column) -> DataFrame:
        text_hash = F.when(
            F.length(text_col) >= _MIN_COPIED_TEXT_LENGTH, F.xxhash64(text_col)
        )
        return filter_not_null(df, "user_url", "movieid").select(
            "user_url",
            "movieid",
            "comment_time",
            rating.cast("int").alias("stars"),
            text_hash.alias("wording"),
        )

    review_stars = F.when(F.col("comment_rate").between(1, 5), F.col("comment_rate"))
    posts = (
        normalize_posts(comments, "comment", parse_stars())
        .unionByName(normalize_posts(metadata, "title", review_stars))
        .distinct()
    )
    vote_key = F.struct("movieid", "comment_time", "stars")
    posts = materialize(posts, "posts").withColumn("vote", vote_key)

    # A movie has at most one row per day and rating here, so the date range bounds the window partition size.
    peer_count = F.when(
        F.col("vote.comment_time").isNotNull() & F.col("vote.stars").isin(1, 5),
        F.col("count") - 1,
    )
    vote_stats = (
        posts.groupBy("vote")
        .count()
        .select(
            "vote",
            (
                peer_count
                / F.sum("count").over(
                    Window.partitionBy("vote.movieid", "vote.comment_time")
                )
            ).alias("company"),
            F.sum("count").over(Window.partitionBy("vote.movieid")).alias("popularity"),
        )
    )
    copied_texts = (
        posts.groupBy("wording")
        .agg(F.count_distinct("user_url").alias("authors"))
        .filter("authors > 1")
    )
    site_ratings = catalogue.select("movieid", clean_site_rating().alias("rate"))
    enriched = lookup_join(
        lookup_join(
            lookup_join(posts, vote_stats, "vote"), copied_texts, "wording", "left"
        ),
        site_ratings,
        "movieid",
        "left",
    )

    def smoothed_mean(value: Column) -> Column:
        # Add one zero-valued pseudo-observation so that a single outlier post does not look like a pattern.
        return F.zeroifnull(F.sum(value.cast("double"))) / (F.count("*") + 1)

    return enriched.groupBy("user_url").agg(
        F.log(F.count("*")).alias("log_posts"),
        smoothed_mean(F.abs(2 * F.col("stars") - F.col("rate"))).alias("mean_abs_gap"),
        smoothed_mean(F.col("stars").isin(1, 5)).alias("extreme_share"),
        smoothed_mean(F.col("rate") < BAD_RATE).alias("bad_movie_share"),
        smoothed_mean(F.col("company")).alias("same_day_company"),
        smoothed_mean(F.col("authors").isNotNull()).alias("copied_text_share"),
        F.avg(F.log("popularity")).alias("mean_log_popularity"),
    )


def get_latest_account_labels(checks: DataFrame) -> DataFrame:
    """Return the ``paid`` label from each account's latest check, dropping accounts whose latest verdict is unclear."""
    latest = latest_per_key(filter_not_null(checks, "user_url"), ["user_url"], ["id"])
    return latest.filter(F.col("verdict").isin("paid", "genuine")).select(
        "user_url", F.expr("verdict = 'paid' AS paid")
    )


def score_accounts(
    features: DataFrame, labels: DataFrame, feature_cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Train on ``feature_cols`` and add the ``paid`` label (if any), ``held_out`` and the probability ``p_paid``.

    About 20% of the accounts are held out as a test set.
    """
    held_out = F.pmod(F.xxhash64("user_url"), 5) == 0
    accounts = materialize(
        features.join(labels, "user_url", "left").withColumn("held_out", held_out),
        "accounts",
    )
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(accounts)
    train_df = (
        filter_not_null(vectors, "paid")
        .filter(~F.col("held_out"))
        .withColumn("label", F.col("paid").cast("double"))
    )
    paid_share = train_df.agg(F.avg("label")).first()[0] or 0.0
    if paid_share in (0, 1):
        return accounts.withColumn("p_paid", F.lit(paid_share))
    model = LogisticRegression(maxIter=25, regParam=0.001).fit(train_df)
    return model.transform(vectors).select(
        *accounts.columns, vector_to_array("probability")[1].alias("p_paid")
    )
