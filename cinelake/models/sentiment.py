"""Sentiment classification trained on short comments, using their star ratings as labels."""

import uuid

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.folders import Folder
from cinelake.functions.movies import parse_stars
from cinelake.functions.text import pair_terms
from cinelake.operators.grouping import filter_not_null

# Terms are hashed into this many features, which fixes the model size at 1 MB regardless of vocabulary size.
FEATURES = 1 << 16


def sentiment_label() -> Column:
    """Return 1 for a comment with four or five stars, 0 for one or two, and null otherwise."""
    return F.when(parse_stars() >= 4, 1).when(parse_stars() <= 2, 0)


def train_sentiment_model(
    train_df: DataFrame, smoothing: float = 0.2
) -> NaiveBayesModel:
    """Fit a naive Bayes model to ``text, label`` rows in one pass, ignoring rows where either is null."""
    # Add one empty text per class so that the model is well defined even if a class has no training rows.
    placeholders = (
        train_df.sparkSession.range(2, numPartitions=1)
        .toDF("label")
        .withColumn("text", F.lit(""))
    )
    labelled = (
        filter_not_null(train_df, "text", "label")
        .select("text", "label")
        .unionByName(placeholders)
    )
    return NaiveBayes(smoothing=smoothing).fit(_with_features(labelled))


def load_or_train_sentiment_model(train_df: DataFrame, path: str) -> NaiveBayesModel:
    """Load the model from ``path``, or train and save it on the first call, so scores are stable across restarts."""
    folder = Folder(train_df.sparkSession, path)
    if folder.find("current"):
        return NaiveBayesModel.load(f"{path}/{folder.read_text('current')}")
    model = train_sentiment_model(train_df)
    attempt_id = uuid.uuid4().hex
    model.save(f"{path}/{attempt_id}")
    folder.write_text("current", attempt_id)
    return model


def score_sentiment(texts: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Replace ``text`` with ``p_positive`` in a batch or streaming DataFrame."""
    scored = model.transform(_with_features(texts))
    passthrough_cols = [name for name in texts.columns if name != "text"]
    return scored.select(
        *passthrough_cols, vector_to_array("probability")[1].alias("p_positive")
    )


def _with_features(texts: DataFrame) -> DataFrame:
    """Add L2-normalized binary term vectors, so that long reviews and short comments are on the same scale.

    Normalization also keeps the probabilities from saturating at 0 or 1 (Rennie et al., 2003).
    """
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="present", numFeatures=FEATURES, binary=True
    )
    vectors = hashing_tf.transform(texts.withColumn("terms", pair_terms("text")))
    return Normalizer(inputCol="present", outputCol="features").transform(vectors)
