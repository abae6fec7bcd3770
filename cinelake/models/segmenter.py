"""A word segmenter that learns its vocabulary and word frequencies from the corpus.

Longest-match segmentation fails on out-of-vocabulary words, which include most names. This module extends the
dictionary with character sequences that have high cohesion in the corpus. It then estimates word probabilities by
alternating segmentation and counting, and segments each text into its most probable word sequence.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.segmentation import build_lexicon_tokenizer, find_new_words
from cinelake.operators.terms import Tokenizer, explode_terms
from cinelake.operators.word_matching import cheapest_path
from cinelake.workspace import materialize

# Two words related to the same movie also co-occur often, but unlike the parts of one word they mostly occur apart.
_MIN_COHESION = 0.3


def learn_lexicon(
    texts: DataFrame, known_words: DataFrame, passes: int = 2, min_count: int = 3
) -> DataFrame:
    """Learn a ``word, cost`` lexicon of known and discovered words, where cost is the negative log probability."""
    known_words = known_words.select("word").distinct()
    new_words = find_new_words(texts, known_words, min_count).filter(
        (F.length("word") == 2) | (F.col("bond") >= _MIN_COHESION)
    )
    # Uniform costs make the first pass segment each character run into as few words as possible.
    lexicon = materialize(
        known_words.unionByName(new_words.select("word")).withColumn(
            "cost", F.lit(1.0)
        ),
        "lexicon",
    )
    for _ in range(passes):
        terms = explode_terms(
            build_lexicon_tokenizer(lexicon, cheapest_path, shortest=1)(
                texts.select("text")
            )
        )
        occurrences = terms.select(
            F.col("term").alias("word"), F.lit(False).alias("is_known")
        )
        counts = (
            occurrences.unionByName(known_words.withColumn("is_known", F.lit(True)))
            .groupBy("word")
            .agg(F.count("*").alias("count"), F.bool_or("is_known").alias("is_known"))
            .filter(
                F.col("is_known")
                | (F.length("word") == 1)
                | (F.col("count") >= min_count)
            )
        )
        counts = materialize(counts, "lexicon")
        total = counts.agg(F.sum("count")).first()[0] or 1
        lexicon = counts.select(
            "word", (math.log(total) - F.log("count")).alias("cost")
        )
    return lexicon


def train_statistical_tokenizer(texts: DataFrame, known_words: DataFrame) -> Tokenizer:
    """Return a tokenizer that uses a lexicon learned from ``texts``."""
    return build_lexicon_tokenizer(learn_lexicon(texts, known_words), cheapest_path)
