"""Predict a movie's genre from the terms in its texts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.grouping import lookup_join, top_n_per_group
from cinelake.operators.terms import cut_into_pairs, repartition_terms, explode_terms
from cinelake.workspace import materialize

# Critical value of the log-likelihood ratio test at p = 0.01 (Dunning, 1993).
CHI_SQUARE_THRESHOLD = 6.63


def predict_genres(
    movies: DataFrame, texts: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Train on the ``movieid, genre`` rows of ``train_df`` and add ``predicted_genre`` to ``movies``.

    A term is a feature for a genre if it is significantly overrepresented in that genre's movies, and its weight is
    the smoothed log ratio of observed to expected counts. Each movie gets the genre with the highest total weight, or
    the most frequent genre if no feature matches. Terms are deduplicated per movie, so a heavily commented movie does
    not dominate its genre.
    """
    occurrences = repartition_terms(
        explode_terms(cut_into_pairs(texts)), ["movieid", "term"]
    )
    terms = materialize(occurrences.distinct(), "movie-terms")
    counts = materialize(
        lookup_join(terms, train_df, "movieid").groupBy("term", "genre").count(),
        "genre-terms",
    )
    total = counts.agg(F.sum("count")).first()[0] or 1
    genre_shares = counts.groupBy("genre").agg((F.sum("count") / total).alias("share"))

    observed = F.col("count")
    expected = F.col("expected")
    term_weights = (
        lookup_join(counts, genre_shares, "genre")
        .withColumn(
            "expected",
            F.col("share") * F.sum(observed).over(Window.partitionBy("term")),
        )
        .filter(
            (observed > expected)
            & (
                2 * (observed * F.log(observed / expected) - observed + expected)
                > CHI_SQUARE_THRESHOLD
            )
        )
        .select("term", "genre", F.log((observed + 1) / (expected + 1)).alias("weight"))
    )
    scores = lookup_join(terms, materialize(term_weights, "cues"), "term").groupBy(
        "movieid", "genre"
    )
    scores = scores.agg(F.round(F.sum("weight"), 9).alias("weight"))
    top_genres = top_n_per_group(scores, ["movieid"], [F.desc("weight"), "genre"], 1)

    most_frequent = (
        train_df.groupBy("genre").count().orderBy(F.desc("count"), "genre").first()
    )
    fallback = F.lit(most_frequent.genre if most_frequent else None)
    predictions = movies.join(
        top_genres.select("movieid", F.col("genre").alias("predicted_genre")),
        "movieid",
        "left",
    )
    return predictions.withColumn(
        "predicted_genre", F.coalesce("predicted_genre", fallback)
    )
