"""Predict star ratings as the global mean plus a movie bias and an account bias (Koren, 2008).

Each bias is a per-key sum, so it is partially aggregated before the shuffle. Matrix factorization would instead send
all the ratings of a popular movie to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.grouping import lookup_join
from cinelake.workspace import materialize

# Regularize each bias as if its movie or account had this many extra ratings with zero residual.
_SHRINKAGE = {"movieid": 2, "user_url": 5}
_MIDPOINT_STARS = 3.0


def predict_stars(train_df: DataFrame, pairs: DataFrame, passes: int = 2) -> DataFrame:
    """Train on ``user_url, movieid, stars`` rows and add ``predicted``, clamped to [1, 5], to ``pairs``."""
    global_mean = train_df.agg(F.avg("stars")).first()[0] or _MIDPOINT_STARS
    biases: dict[str, DataFrame] = {}

    def predict(df: DataFrame) -> DataFrame:
        df = df.withColumn("predicted", F.lit(global_mean))
        for key, bias in biases.items():
            adjusted = F.col("predicted") + F.zeroifnull("bias")
            df = (
                lookup_join(df, bias, key, "left")
                .withColumn("predicted", adjusted)
                .drop("bias")
            )
        return df

    for _ in range(passes):
        for key, shrinkage in _SHRINKAGE.items():
            biases.pop(key, None)
            bias = F.sum(F.col("stars") - F.col("predicted")) / (
                F.count("*") + shrinkage
            )
            biases[key] = materialize(
                predict(train_df).groupBy(key).agg(bias.alias("bias")), "biases"
            )
    return predict(pairs).withColumn(
        "predicted", F.round(F.least(F.greatest("predicted", F.lit(1)), F.lit(5)), 9)
    )
