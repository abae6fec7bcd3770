"""Audience queries: comment activity over time, rating behaviour and coordinated accounts."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.accounts import rating_bias, rating_rings
from cinelake.operators.audience import (
    comment_percentile_dates,
    detect_comment_bursts,
    estimate_genre_overlap,
    genre_year_summary,
    estimate_yearly_audience,
)
from cinelake.operators.catalogue import deduplicate_catalogue
from cinelake.sources.tables import read_table


def comment_date_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each movie reached 10% to 60%, and 100%, of its comments."""
    return comment_percentile_dates(_read_comments(spark, data_dir))


def comment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a movie's comment volume spiked, such as after a release or during a paid campaign."""
    return detect_comment_bursts(_read_comments(spark, data_dir))


def genre_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comments, accounts and star ratings by genre and year, with subtotals and a grand total."""
    return genre_year_summary(
        _read_comments(spark, data_dir), _read_catalogue(spark, data_dir)
    )


def reviewer_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's deviation from site ratings, share of low-rated movies and peak daily rating count."""
    return rating_bias(
        _read_comments(spark, data_dir), _read_catalogue(spark, data_dir)
    )


def reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rings of accounts that repeatedly give the same extreme rating to the same movies on the same days."""
    return rating_rings(_read_comments(spark, data_dir))


def approx_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's yearly and cumulative number of distinct commenters."""
    return estimate_yearly_audience(_read_comments(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of commenters shared by each pair of genres."""
    return estimate_genre_overlap(
        _read_comments(spark, data_dir), _read_catalogue(spark, data_dir)
    )


def _read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_essay")


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_catalogue(read_table(spark, data_dir, "movie_detail"))
