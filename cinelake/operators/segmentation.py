"""Lexicon-based word segmentation for Han text, and discovery of out-of-vocabulary words."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.text import HAN, is_han_word, extract_script_runs
from cinelake.operators import word_matching
from cinelake.operators.grouping import add_up, lookup_join
from cinelake.operators.terms import TEXT_BYTES_PER_TASK, Tokenizer
from cinelake.operators.word_matching import (
    Strategy,
    build_trie,
    segment_runs,
    longest_match,
)
from cinelake.workspace import materialize, estimate_task_count

# Pickle the matching code by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(word_matching)

# A trie takes at most 16 bytes per lexicon character, so this caps the broadcast at 64 MB.
MAX_BROADCAST_CHARACTERS = 4_000_000
_BUCKETS_PER_TASK = 4


def build_dictionary_tokenizer(
    dictionary: DataFrame, broadcast_characters: int = MAX_BROADCAST_CHARACTERS
) -> Tokenizer:
    """Build a forward maximum matching tokenizer, which takes the longest dictionary ``word`` at each position."""
    lexicon_df = dictionary.select("word", F.lit(0.0).alias("cost"))
    return build_lexicon_tokenizer(
        lexicon_df, longest_match, broadcast_characters=broadcast_characters
    )


def build_lexicon_tokenizer(
    lexicon: DataFrame,
    strategy: Strategy,
    shortest: int = 2,
    broadcast_characters: int = MAX_BROADCAST_CHARACTERS,
) -> Tokenizer:
    """Build a tokenizer from a ``word, cost`` lexicon. Terms of fewer than ``shortest`` characters are dropped.

    The lexicon is broadcast if its total length is at most ``broadcast_characters``. A larger one stays distributed,
    and each text is joined to the words that occur in it.
    """
    words_df = lexicon.filter(is_han_word("word"))
    total_chars, word_lengths = words_df.agg(
        F.sum(F.length("word")), F.collect_set(F.length("word"))
    ).first()
    if (total_chars or 0) <= broadcast_characters:
        return _build_broadcast_tokenizer(words_df, strategy, shortest)
    return _build_join_tokenizer(words_df, word_lengths, strategy, shortest)


def score_ngram_cohesion(
    texts: DataFrame, min_occurrences: int = 5, max_length: int = 4
) -> DataFrame:
    """Score frequent n-grams of 2 to ``max_length`` Han characters, returning ``word, occurrences, cohesion, bond``.

    Both scores are minimums over all two-way splits of the n-gram. ``cohesion`` is the ratio of its observed count to
    the count expected if the parts were independent. ``bond`` is its count divided by that of the rarer part.
    """
    # Substrings of a frequent n-gram are also frequent, so the many rare n-grams can be pruned before the joins.
    counts_df = _count_frequent_ngrams(texts, min_occurrences, max_length)
    is_unigram = F.length("word") == 1
    total_chars = counts_df.filter(is_unigram).agg(F.sum("occurrences")).first()[0] or 0

    splits_df = counts_df.filter(~is_unigram).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    )
    part_counts_df = counts_df.filter(F.length("word") < max_length)
    for side, part in {
        "head": F.left("word", "cut"),
        "tail": F.substr("word", F.col("cut") + 1),
    }.items():
        splits_df = lookup_join(
            splits_df.withColumn(side, part),
            part_counts_df.toDF(side, f"{side}s"),
            side,
        )
    joint_count = F.col("occurrences").cast("double")
    return splits_df.groupBy("word", "occurrences").agg(
        F.min(
            joint_count * total_chars / (F.col("heads").cast("double") * F.col("tails"))
        ).alias("cohesion"),
        F.min(joint_count / F.least("heads", "tails")).alias("bond"),
    )


def find_new_words(
    texts: DataFrame,
    known_words: DataFrame,
    min_occurrences: int = 5,
    min_cohesion: float = 50,
) -> DataFrame:
    """Return the high-cohesion n-grams that are not in ``known_words``."""
    ngrams_df = score_ngram_cohesion(texts, min_occurrences).filter(
        F.col("cohesion") >= min_cohesion
    )
    return ngrams_df.join(known_words.select("word"), "word", "left_anti")


def _count_frequent_ngrams(
    texts: DataFrame, min_occurrences: int, max_length: int
) -> DataFrame:
    """Count every Han character, and every longer n-gram with at least ``min_occurrences``, as ``word, occurrences``.

    Only windows of ``max_length`` are shuffled. They are bucketed by their first two characters, and shorter n-grams
    are counted from their prefixes.
    """
    num_tasks = estimate_task_count(texts, TEXT_BYTES_PER_TASK)
    num_buckets = num_tasks * _BUCKETS_PER_TASK

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from word_matching.bucket_windows(
                batch["runs"].flatten(), max_length, num_buckets
            )

    def count_bucket_ngrams(bucket: pa.Table) -> pa.Table:
        return word_matching.count_ngrams(bucket, max_length, min_occurrences)

    runs_df = texts.select(
        F.regexp_extract_all("text", F.lit(f"{HAN}++"), 0).alias("runs")
    )
    bucketed_df = runs_df.mapInArrow(
        assign_buckets, "bucket int, windows array<int>, counts array<bigint>"
    ).repartition(num_tasks, "bucket")
    counts_df = materialize(
        bucketed_df.groupBy("bucket").applyInArrow(
            count_bucket_ngrams, "word string, occurrences bigint"
        ),
        "sequences",
    )
    is_unigram = F.length("word") == 1
    return counts_df.filter(~is_unigram).union(
        materialize(add_up(counts_df.filter(is_unigram), ["word"]), "characters")
    )


def _build_broadcast_tokenizer(
    words: DataFrame, strategy: Strategy, shortest: int
) -> Tokenizer:
    table = words.toArrow()
    entries = table["word"].combine_chunks()
    costs = table["cost"].to_numpy()
    broadcast_trie = words.sparkSession.sparkContext.broadcast(
        build_trie(entries, costs)
    )

    @F.arrow_udf("array<string>")
    def segment_udf(runs: pa.Array) -> pa.Array:
        return segment_runs(runs, broadcast_trie.value, strategy, shortest)

    return lambda texts: texts.withColumn(
        "terms", segment_udf(extract_script_runs("text"))
    ).drop("text")


def _build_join_tokenizer(
    words: DataFrame, word_lengths: list[int], strategy: Strategy, shortest: int
) -> Tokenizer:
    @F.arrow_udf("array<string>")
    def segment_udf(runs: pa.Array, matched_words: pa.Array) -> pa.Array:
        entries, costs = matched_words.flatten().flatten()
        return segment_runs(
            runs, build_trie(entries, costs.to_numpy()), strategy, shortest
        )

    def tokenize(texts: DataFrame) -> DataFrame:
        with_id_df = materialize(
            texts.withColumn("text_id", F.monotonically_increasing_id()), "texts"
        )
        ngrams = (
            F.regexp_extract_all("text", F.lit(f"(?=({HAN}{{{length}}})){HAN}"), 1)
            for length in word_lengths
        )
        candidates_df = with_id_df.select(
            "text_id", F.explode(F.array_distinct(F.concat(*ngrams))).alias("word")
        )
        matches_by_text = lookup_join(candidates_df, words, "word").groupBy("text_id")
        matches_by_text = matches_by_text.agg(
            F.collect_set(F.struct("word", "cost")).alias("found")
        )
        segmented_df = with_id_df.join(matches_by_text, "text_id", "left").withColumn(
            "terms", segment_udf(extract_script_runs("text"), "found")
        )
        return segmented_df.drop("text", "text_id", "found")

    return tokenize
