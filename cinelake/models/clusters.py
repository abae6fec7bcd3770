"""Cluster movies by their star rating distribution, such as loved, ignored or polarizing."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.movies import percentage
from cinelake.operators.grouping import filter_not_null
from cinelake.workspace import materialize

_STAR_SHARE_COLUMNS = [f"star_{stars}" for stars in range(1, 6)]


def cluster_by_stars(
    catalogue: DataFrame,
    num_clusters: int = 8,
    max_unexplained: float = 0.1,
    max_attempts: int = 10,
) -> DataFrame:
    """Return each movie's ``cluster``, the ``cluster_size``, and the ``distance`` of its star shares from the centroid.

    Movies missing any of the five shares are dropped. K-means can converge to a local optimum, so it is run with up to
    ``max_attempts`` seeds, until the fraction of unexplained variance is at most ``max_unexplained``.
    """
    profiles = catalogue.select(
        "movieid", *(percentage(name).alias(name) for name in _STAR_SHARE_COLUMNS)
    )
    profiles = materialize(filter_not_null(profiles, *_STAR_SHARE_COLUMNS), "profiles")
    sum_of_squares = profiles.agg(
        F.count("*") * sum(F.var_pop(name) for name in _STAR_SHARE_COLUMNS)
    ).first()[0]
    if sum_of_squares:
        vectors = VectorAssembler(
            inputCols=_STAR_SHARE_COLUMNS, outputCol="features"
        ).transform(profiles)
        assigned = _fit_best_model(
            vectors, num_clusters, max_unexplained * sum_of_squares, max_attempts
        ).transform(vectors)
    else:
        assigned = profiles.withColumn("cluster", F.lit(0))

    means = [F.avg(name).alias(f"mean_{name}") for name in _STAR_SHARE_COLUMNS]
    centroids = materialize(
        assigned.groupBy("cluster").agg(F.count("*").alias("cluster_size"), *means),
        "centres",
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in _STAR_SHARE_COLUMNS)
    )
    return assigned.join(centroids, "cluster").select(
        "movieid", "cluster", "cluster_size", distance.alias("distance")
    )


def _fit_best_model(
    vectors: DataFrame, num_clusters: int, target_cost: float, max_attempts: int
) -> KMeansModel:
    models = []
    for seed in range(max_attempts):
        models.append(
            KMeans(k=num_clusters, seed=seed, tol=0.05, predictionCol="cluster").fit(
                vectors
            )
        )
        if models[-1].summary.trainingCost <= target_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
