"""Topic modelling of long reviews with latent Dirichlet allocation (LDA)."""

import math

import numpy as np
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.grouping import lookup_join, top_n_per_group
from cinelake.operators.keywords import collect_ranked_list
from cinelake.operators.terms import explode_terms, drop_stop_words
from cinelake.workspace import materialize

_TOP_TERM_COUNT = 10
# Total pseudo-count of each topic's term prior, regardless of how many hash buckets are empty.
_PRIOR_TERMS = 200
# Each task returns a model-sized matrix on every pass, so tasks with fewer reviews are not worth the overhead.
_LEAST_TASK_REVIEWS = 1_000
_MOST_TASK_REVIEWS = 100_000


def infer_movie_topics(
    tokenized: DataFrame,
    stop_words: DataFrame,
    topics: int = 12,
    slots: int = 1 << 16,
    common_share: float = 0.02,
    passes: int = 12,
) -> DataFrame:
    """Infer per-movie topic distributions as ``movieid, topic, share, reviews, top_terms`` from ``movieid, terms``.

    Each review is a document, and a movie's distribution is the mean over its reviews. Every pass trains on all reviews
    and all terms except stop words. Terms are hashed into ``slots`` buckets, which fixes the model size; those in more
    than ``common_share`` of the reviews are downweighted proportionally. ``reviews`` counts the reviews with at least
    one term; a movie with no such review gets the model's prior topic distribution.
    """
    tokenized = materialize(
        tokenized.withColumn("review", F.monotonically_increasing_id()), "tokenized"
    )
    occurrences = drop_stop_words(explode_terms(tokenized), stop_words)
    hashing_tf = HashingTF(numFeatures=slots, inputCol="terms", outputCol="counts")
    reviews = occurrences.groupBy("review", "movieid").agg(
        F.collect_list("term").alias("terms")
    )
    documents = materialize(
        hashing_tf.transform(reviews).select("movieid", "counts"), "documents"
    )
    if documents.isEmpty():
        schema = "movieid string, topic int, share double, reviews bigint, top_terms array<string>"
        return tokenized.sparkSession.createDataFrame([], schema)

    inverse_doc_freq = np.exp(IDF(inputCol="counts").fit(documents).idf.toArray())
    weights = Vectors.dense(np.minimum(common_share * inverse_doc_freq, 1.0))
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    )
    documents = scaler.transform(_repartition_evenly(documents))
    # A full-batch pass can replace the previous estimate entirely, so the learning rate does not need to decay.
    lda = LDA(k=topics, maxIter=passes, subsamplingRate=1.0, learningDecay=1e-6, seed=1)
    model = lda.setTopicConcentration(_PRIOR_TERMS / slots).fit(documents)

    topic_shares = F.posexplode(vector_to_array("topicDistribution")).alias(
        "topic", "share"
    )
    grouped_shares = (
        model.transform(documents)
        .select("movieid", topic_shares)
        .groupBy("movieid", "topic")
    )
    mean_shares = grouped_shares.agg(
        F.avg("share").alias("share"), F.count("*").alias("reviews")
    )
    prior = model.estimatedDocConcentration().toArray()
    prior_shares = F.posexplode(F.lit((prior / prior.sum()).tolist())).alias(
        "topic", "share"
    )
    movies_without_terms = (
        tokenized.select("movieid")
        .distinct()
        .join(documents.select("movieid").distinct(), "movieid", "left_anti")
    )
    movie_topics = mean_shares.unionByName(
        movies_without_terms.select("movieid", prior_shares, F.lit(0).alias("reviews"))
    )
    return lookup_join(
        movie_topics,
        materialize(_top_terms(model, hashing_tf, occurrences), "topics"),
        "topic",
        "left",
    )


def _repartition_evenly(documents: DataFrame) -> DataFrame:
    """Repartition reviews evenly across cores, since every pass waits for its slowest task.

    The materialized reviews are so small that Spark would otherwise pack their files into a few skewed partitions.
    """
    cores = documents.sparkSession.sparkContext.defaultParallelism
    num_reviews = documents.count()
    num_partitions = min(
        cores * math.ceil(num_reviews / _MOST_TASK_REVIEWS / cores),
        num_reviews // _LEAST_TASK_REVIEWS,
    )
    return documents.repartition(num_partitions) if num_partitions > 1 else documents


def _top_terms(
    model: LDAModel, hashing_tf: HashingTF, occurrences: DataFrame
) -> DataFrame:
    """Return each topic's top terms: the most frequent term in each of its highest-weighted hash buckets."""
    vocabulary = hashing_tf.transform(
        occurrences.groupBy("term").count().withColumn("terms", F.array("term"))
    )
    term_slots = vocabulary.select(
        "term", "count", F.unwrap_udt("counts")["indices"][0].alias("slot")
    )
    slot_labels = top_n_per_group(
        term_slots, ["slot"], [F.desc("count"), "term"], 1
    ).select("slot", "term")
    top_slots = model.describeTopics(_TOP_TERM_COUNT).select(
        "topic", F.posexplode("termIndices").alias("rank", "slot")
    )
    return (
        top_slots.join(slot_labels, "slot")
        .groupBy("topic")
        .agg(collect_ranked_list("term").alias("top_terms"))
    )
