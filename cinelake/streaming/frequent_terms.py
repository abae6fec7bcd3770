"""Track the most frequent terms (heavy hitters) in a stream using bounded memory."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.grouping import add_up
from cinelake.operators.terms import count_terms, cut_into_pairs
from cinelake.sinks.batch_log import BatchLog
from cinelake.streaming.batches import parse_batch_id, for_each_batch
from cinelake.workspace import cached, repartition_small_input


def track_frequent_terms(
    reviews: DataFrame,
    stop_words: DataFrame,
    path: str,
    share: float = 0.001,
    error: float = 0.0001,
    every_seconds: float | None = None,
) -> DataFrame:
    """Return terms that make up at least ``share`` of all term occurrences, as ``term, estimate, total_terms``.

    The state is a Misra-Gries summary of ``1 / error`` counters (Agarwal et al., "Mergeable summaries", 2012). Each
    batch is counted exactly and merged in, then the largest evicted count is subtracted from the remaining counters.
    Estimates never overcount, and undercount by at most ``error`` times the total. There are no false negatives, and
    no term with a share below ``share - error`` is reported.
    """
    max_counters = math.ceil(1 / error)
    # The row whose term is null holds the exact total.
    summaries = BatchLog(
        reviews.sparkSession, f"{path}/summaries", "term string, tf bigint"
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        batch_id = parse_batch_id(label)
        batch_counts = count_terms(
            cut_into_pairs(repartition_small_input(batch)), stop_words, keys=[]
        )
        with_total = batch_counts.withColumn(
            "term", F.explode(F.array("term", F.lit(None)))
        )
        merged = add_up(
            with_total.unionByName(summaries.read(str(batch_id - 1))), ["term"]
        )
        with cached(
            merged.orderBy(F.desc("tf"), "term").limit(max_counters + 2)
        ) as top_terms:
            num_terms, min_count = top_terms.agg(F.count("term"), F.min("tf")).first()
            decrement = F.when(
                F.col("term").isNotNull(), min_count if num_terms > max_counters else 0
            ).otherwise(0)
            summaries.append(
                top_terms.withColumn("tf", F.col("tf") - decrement).filter(
                    F.col("tf") > 0
                ),
                str(batch_id),
            )

    for_each_batch(
        reviews.select(F.col("content").alias("text")),
        process_batch,
        f"{path}/progress",
        every_seconds,
    )
    summary = summaries.read(max(summaries.labels(), key=int, default="0"))
    total = (
        summary.agg(F.max(F.when(F.col("term").isNull(), F.col("tf")))).first()[0] or 0
    )
    frequent_terms = summary.filter(
        F.col("term").isNotNull() & (F.col("tf") >= (share - error) * total)
    )
    return frequent_terms.select(
        "term",
        F.col("tf").alias("estimate"),
        F.lit(total).cast("bigint").alias("total_terms"),
    )
