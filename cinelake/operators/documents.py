"""Concatenate each movie's texts into one document.

A whole document is a single value, so it is limited to 2 GB. :func:`build_document_parts` has no such limit, and the
keyword jobs do not build documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.grouping import (
    assign_range_blocks,
    aggregate_preceding,
    lookup_join,
)

PART_BYTES = 64 << 10


def build_document_parts(
    texts: DataFrame, order_col: str, separator: str = "", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Build each movie's document as ``movieid, part, texts, content`` rows, to be read in ascending ``part`` order.

    Part n (zero-based) holds the texts that start in the n-th range of ``part_bytes`` bytes, so it exceeds that size by
    at most one text, and a very large movie is spread across many tasks. Null texts are counted but add no content.
    """
    text_bytes = F.zeroifnull(F.octet_length("text") + len(separator.encode()))
    blocks = assign_range_blocks(
        texts.select("movieid", order_col, "text"), ["movieid"], [order_col]
    )
    with_offsets = aggregate_preceding(
        blocks, ["movieid"], [order_col], before=(F.sum, text_bytes)
    )
    parts = with_offsets.groupBy(
        "movieid",
        F.floor(F.zeroifnull("before") / part_bytes).cast("int").alias("part"),
    )
    return parts.agg(
        F.count("*").alias("texts"),
        _concat_ordered("text", order_col, separator).alias("content"),
    )


def build_documents(texts: DataFrame, order_col: str, separator: str = "") -> DataFrame:
    """Return one ``movieid, texts, content`` row per movie, concatenating its texts by ascending ``order_col``."""
    return texts.groupBy("movieid").agg(
        F.count("*").alias("texts"),
        _concat_ordered("text", order_col, separator).alias("content"),
    )


def join_documents(
    reviews: DataFrame,
    review_order_col: str,
    comments: DataFrame,
    comment_order_col: str,
) -> DataFrame:
    """Concatenate reviews followed by comments for each movie that has both.

    Movies are first matched on id alone to avoid building documents that would then be dropped.
    """
    review_texts = reviews.select(
        "movieid",
        F.col(review_order_col).alias("review_place"),
        F.col("text").alias("review"),
    )
    comment_texts = comments.select(
        "movieid",
        F.col(comment_order_col).alias("comment_place"),
        F.col("text").alias("comment"),
    )
    matched_ids = (
        review_texts.select("movieid")
        .distinct()
        .join(comment_texts.select("movieid").distinct(), "movieid")
    )
    texts = lookup_join(
        review_texts.unionByName(comment_texts, allowMissingColumns=True),
        matched_ids,
        "movieid",
        "left_semi",
    )
    concat_exprs = (
        _concat_ordered(text_col, f"{text_col}_place", "").alias(text_col)
        for text_col in ("review", "comment")
    )
    return (
        texts.groupBy("movieid")
        .agg(*concat_exprs)
        .select(
            "movieid",
            F.length("review").cast("bigint").alias("review_chars"),
            F.length("comment").cast("bigint").alias("comment_chars"),
            F.concat("review", "comment").alias("content"),
        )
    )


def _concat_ordered(text_col: str, order_col: str, separator: str) -> Column:
    entry = F.when(F.col(text_col).isNotNull(), F.struct(order_col, text_col))
    return F.array_join(F.sort_array(F.collect_list(entry))[text_col], separator)
