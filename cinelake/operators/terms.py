"""Tokenize texts and compute term frequencies.

Texts are rows with a ``text`` column. A tokenizer replaces that column with an array of ``terms``. Each text is
tokenized independently and never shuffled by key, so no task has to hold all the text of a heavily reviewed movie.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.keys import extract_movieid_from_key
from cinelake.functions.text import pair_terms
from cinelake.workspace import materialize, repartition_small_input, estimate_task_count

Tokenizer = Callable[[DataFrame], DataFrame]

# Text grows to about 30x its stored size when exploded into terms, so each task gets far less than a file split.
TEXT_BYTES_PER_TASK = 4 << 20
_TERMS_PER_SHARD = 200_000
_BYTES_PER_TERM = 3
_SIZING_SHARE = 0.02


def select_review_texts(
    store: DataFrame, *extra_cols: str, deal: bool = True
) -> DataFrame:
    """Select the stored reviews as ``movieid, text``, preceded by any ``extra_cols``.

    The result is repartitioned into small tasks. Pass ``deal=False`` if the next step does its own repartitioning, as
    keyword ranking does.
    """
    texts_df = store.select(
        *extra_cols,
        extract_movieid_from_key("row_key").alias("movieid"),
        F.col("content").alias("text"),
    )
    return _repartition_texts(repartition_small_input(texts_df)) if deal else texts_df


def select_movie_texts(
    df: DataFrame, text_col: str, *extra_cols: str, deal: bool = True
) -> DataFrame:
    """Like :func:`select_review_texts`, for one text column of a table. Rows with a null ``movieid`` are dropped."""
    texts_df = (repartition_small_input(df) if deal else df).select(
        *extra_cols, "movieid", F.col(text_col).alias("text")
    )
    texts_df = texts_df.filter(F.col("movieid").isNotNull())
    return _repartition_texts(texts_df) if deal else texts_df


def get_word_list(word_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the ``word`` column of one list, such as ``stop`` or ``dictionary``."""
    return word_lists.filter(F.col("list_name") == list_name).select("word")


def cut_into_pairs(texts: DataFrame) -> DataFrame:
    """Tokenize texts without a dictionary; see :func:`cinelake.functions.text.pair_terms`."""
    return texts.withColumn("terms", pair_terms("text")).drop("text")


def explode_terms(tokenized: DataFrame) -> DataFrame:
    """Return one row per occurrence of a ``term``."""
    # A plain explode makes Spark add an emptiness check that tokenizes every text a second time.
    return (
        tokenized.withColumn("term", F.explode_outer("terms"))
        .drop("terms")
        .filter(F.col("term").isNotNull())
    )


def drop_stop_words(
    df: DataFrame, stop_words: DataFrame, extra_stop_words: Sequence[str] = ()
) -> DataFrame:
    """Drop the rows whose ``term`` is in ``stop_words`` or ``extra_stop_words``.

    Apply this after counting: Spark pushes it below the aggregation if the list is small enough to broadcast.
    """
    filtered_df = (
        df.filter(~F.col("term").isin(list(extra_stop_words)))
        if extra_stop_words
        else df
    )
    return filtered_df.join(stop_words, F.col("term") == F.col("word"), "left_anti")


def estimate_term_count(text_col: str = "text") -> Column:
    """Estimate a text's term count from its byte length, without tokenizing it."""
    return F.octet_length(text_col) / _BYTES_PER_TERM


def estimate_shard_count(term_count: Column) -> Column:
    """Aggregate the ``term_count`` of a key's texts into the number of ``shards`` that the key needs."""
    return F.greatest(F.ceil(F.sum(term_count) / _TERMS_PER_SHARD), F.lit(1)).alias(
        "shards"
    )


def repartition_terms(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition term rows by ``keys``, scaling the partition count with the input size."""
    return df.repartition(estimate_task_count(df, TEXT_BYTES_PER_TASK), *keys)


def shard_term_occurrences(
    tokenized: DataFrame,
    stop_words: DataFrame,
    shard_counts: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Return term occurrences, excluding stop words, in bounded-size partitions by ``keys`` and ``shard``.

    A key's terms are co-located so that one task can count them and select the top terms. Only skewed keys, those with
    multiple ``shards`` in ``shard_counts``, are split by term hash.
    """
    skewed_keys_df = F.broadcast(
        shard_counts.filter("shards > 1").select(*keys, "shards")
    )
    occurrences_df = explode_terms(tokenized.join(skewed_keys_df, list(keys), "left"))
    filtered_df = drop_stop_words(occurrences_df, materialize(stop_words, "stop-words"))
    sharded_df = filtered_df.withColumn(
        "shard", F.zeroifnull(F.pmod(F.xxhash64("term"), "shards"))
    ).drop("shards")
    return repartition_terms(sharded_df, [*keys, "shard"])


def count_terms(
    tokenized: DataFrame, stop_words: DataFrame, keys: Sequence[str] = ("movieid",)
) -> DataFrame:
    """Compute the term frequency (``tf``) per key, excluding stop words."""
    if not keys:
        # With no keys to co-locate, each task can pre-aggregate its term counts before the shuffle.
        return drop_stop_words(
            explode_terms(tokenized).groupBy("term").agg(F.count("*").alias("tf")),
            stop_words,
        )
    # The sample only decides which keys are split. All texts are counted.
    shard_counts_df = (
        tokenized.sample(_SIZING_SHARE, seed=1)
        .groupBy(*keys)
        .agg(estimate_shard_count(F.size("terms") / _SIZING_SHARE))
    )
    sharded_df = shard_term_occurrences(
        tokenized, stop_words, materialize(shard_counts_df, "sizes"), keys
    )
    return (
        sharded_df.groupBy(*keys, "shard", "term")
        .agg(F.count("*").alias("tf"))
        .drop("shard")
    )


def count_terms_and_texts(
    tokenized: DataFrame, stop_words: DataFrame, extra_stop_words: Sequence[str] = ()
) -> DataFrame:
    """Compute the term frequency (``tf``) and document frequency (``texts``) of each movie's terms.

    Terms are deduplicated within each text's array, which avoids the extra shuffle of a distinct count.
    """
    term_arrays = F.posexplode(F.array("terms", F.array_distinct("terms"))).alias(
        "once_per_text", "terms"
    )
    occurrences_df = explode_terms(tokenized.select("movieid", term_arrays))
    counts_df = occurrences_df.groupBy("movieid", "term").agg(
        F.count_if(F.col("once_per_text") == 0).alias("tf"),
        F.count_if(F.col("once_per_text") == 1).alias("texts"),
    )
    return drop_stop_words(counts_df, stop_words, extra_stop_words)


def _repartition_texts(texts: DataFrame) -> DataFrame:
    if texts.isStreaming:
        return texts
    num_tasks = estimate_task_count(texts, TEXT_BYTES_PER_TASK)
    return (
        texts.repartition(num_tasks)
        if num_tasks > texts.sparkSession.sparkContext.defaultParallelism
        else texts
    )
