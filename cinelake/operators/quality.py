"""Data quality checks for tables and feeds: row counts, missing data and late arrivals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.movies import extract_related_movieids
from cinelake.functions.text import escape_regex
from cinelake.functions.times import seconds_between
from cinelake.operators.grouping import (
    assign_range_blocks,
    aggregate_preceding,
    union_with_label,
)
from cinelake.operators.reviews import CRAWLER_FORMAT, ReviewFormat, split_row_keys
from cinelake.schemas import AUDIT_COLUMNS, CATALOGUE, REPLICATED_TABLES, TableSpec


def compute_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and distinct movie count of each table."""
    size_aggs = [
        F.count("*").alias("row_count"),
        F.count_distinct("movieid").alias("movies"),
    ]
    return union_with_label(
        {name: df.agg(*size_aggs) for name, df in tables.items()}, "table_name"
    )


def validate_tables(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec] = REPLICATED_TABLES
) -> DataFrame:
    """Count missing movie ids, unknown movie ids, duplicate rows and over-length text values in each table."""
    hashed_df = union_with_label(
        {spec.name: _hash_rows(tables[spec.name], spec) for spec in specs}, "table_name"
    )
    copy_count = F.col("count")
    per_movie_df = (
        hashed_df.groupBy(hashed_df.columns)
        .count()
        .groupBy("table_name", "movieid")
        .agg(
            F.sum(copy_count).alias("row_count"),
            F.sum(copy_count - 1).alias("repeats"),
            F.sum(F.when(F.col("is_wide"), copy_count)).alias("too_wide"),
        )
    )
    known_movies_df = (
        tables[CATALOGUE.name].select("movieid", F.lit(True).alias("known")).distinct()
    )
    has_movieid = F.coalesce("movieid", F.lit("")) != ""
    totals_df = (
        per_movie_df.join(known_movies_df, "movieid", "left")
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.when(~has_movieid, F.col("row_count"))).alias("no_movieid"),
            F.sum(
                F.when(has_movieid & F.col("known").isNull(), F.col("row_count"))
            ).alias("unknown_movie"),
            F.sum("repeats").alias("repeats"),
            F.sum("too_wide").alias("too_wide"),
        )
    )
    names_df = totals_df.sparkSession.range(1).select(
        F.explode(F.lit([spec.name for spec in specs])).alias("table_name")
    )
    return names_df.join(totals_df, "table_name", "left").fillna(0)


def find_uncatalogued_movies(
    details: DataFrame, comments: DataFrame, store: DataFrame, members: DataFrame
) -> DataFrame:
    """Return well-formed movie ids that are referenced but missing from the catalogue, with counts per source."""
    references = {
        "comments": comments.select("movieid"),
        "reviews": split_row_keys(store).select("movieid"),
        "list_entries": members.select("movieid"),
        "links": details.select(F.explode(extract_related_movieids()).alias("movieid")),
        "catalogued": details.select("movieid"),
    }
    count_aggs = [F.count_if(F.col("kind") == kind).alias(kind) for kind in references]
    counts_df = union_with_label(references, "kind").groupBy("movieid").agg(*count_aggs)
    return counts_df.filter(
        (F.col("catalogued") == 0) & F.col("movieid").rlike(r"\A[0-9]{5,}\z")
    ).drop("catalogued")


def compute_metadata_coverage(
    store: DataFrame, metadata: DataFrame, review_format: ReviewFormat = CRAWLER_FORMAT
) -> DataFrame:
    """Count each movie's reviews that have both a body and metadata, or only one of the two."""
    reviewid = F.regexp_extract(
        "film_critics_url", rf"\A{escape_regex(review_format.url_prefix)}([0-9]+)/", 1
    )
    metadata_keys_df = (
        metadata.select("movieid", reviewid.alias("reviewid"))
        .dropna()
        .filter(F.col("reviewid") != "")
    )
    keys_df = union_with_label(
        {
            "body": split_row_keys(store).select("movieid", "reviewid"),
            "metadata": metadata_keys_df,
        },
        "side",
    )
    reviews_df = keys_df.groupBy("movieid", "reviewid").agg(
        *(F.bool_or(F.col("side") == side).alias(side) for side in ("body", "metadata"))
    )
    return reviews_df.groupBy("movieid").agg(
        F.count_if(F.col("body") & F.col("metadata")).alias("matched"),
        F.count_if(~F.col("metadata")).alias("body_only"),
        F.count_if(~F.col("body")).alias("metadata_only"),
    )


def find_late_messages(messages: DataFrame, max_lag_seconds: float) -> DataFrame:
    """Return messages more than ``max_lag_seconds`` behind the latest timestamp seen earlier in their partition."""
    partition_cols = ["msg_partition"]
    order_cols = ["msg_offset"]
    blocks_df = assign_range_blocks(
        messages.select(*partition_cols, *order_cols, "msg_time"),
        partition_cols,
        order_cols,
    )
    running_max_df = aggregate_preceding(
        blocks_df, partition_cols, order_cols, high_time=(F.max, F.col("msg_time"))
    )
    lag = seconds_between("msg_time", "high_time")
    return running_max_df.filter(lag > max_lag_seconds).select(
        *partition_cols, *order_cols, "msg_time", "high_time", lag.alias("late_seconds")
    )


def _hash_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Hash each row's content with SHA-256 so that duplicate detection does not shuffle the text."""

    def normalize_column(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
        return (
            (F.col(name) + 0.0).alias(name)
            if spec.columns[name] == "double"
            else F.col(name)
        )

    content = F.struct(
        *(
            normalize_column(name)
            for name in spec.columns
            if name not in ("id", *AUDIT_COLUMNS)
        )
    )
    text_col, max_length = spec.main_text
    digest = F.unhex(F.sha2(F.to_json(content), 256))
    return df.select(
        "movieid",
        digest.alias("digest"),
        (F.length(text_col) > max_length).alias("is_wide"),
    )
