"""Join the stream of review bodies with the change stream that carries their titles and ratings."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.times import floor_to_interval, add_seconds
from cinelake.operators.reviews import CRAWLER_FORMAT, TOPIC_ORDER, ReviewFormat
from cinelake.schemas import MESSAGE_POSITION_COLUMNS
from cinelake.sinks.keyed_table import KeyedTable, once_per_key
from cinelake.streaming.batches import for_each_batch
from cinelake.workspace import materialize, run_concurrently

METADATA_COLUMNS = ("movieid", "film_critics_url", "title", "comment_rate")

_PAIR_KEYS = (
    "review_partition",
    "review_offset",
    "pos",
    "change_topic",
    "change_partition",
    "change_offset",
)


def maintain_review_metadata_join(
    reviews: DataFrame,
    changes: DataFrame,
    path: str,
    within_seconds: int = 600,
    every_seconds: float | None = None,
) -> DataFrame:
    """Incrementally materialize and return :func:`join_reviews_with_metadata` for two streams, with no lateness limit.

    Spark's state store is not used. Each side is stored once, without review bodies and indexed by time bucket, and
    each batch is joined only with the same and adjacent buckets of the other side.
    """
    spark = reviews.sparkSession
    time_bucket = floor_to_interval("msg_time", within_seconds).alias("time_slot")
    streams = {
        "review": reviews.select(
            *TOPIC_ORDER,
            "msg_time",
            "movieid",
            "reviewid",
            _content_length(reviews),
            time_bucket,
        ),
        "change": changes.select(
            *MESSAGE_POSITION_COLUMNS, "msg_time", *METADATA_COLUMNS, time_bucket
        ),
    }
    stores = {
        name: KeyedTable(
            spark,
            f"{path}/{name}s",
            streams[name].schema.toDDL(),
            keys,
            once_per_key,
            index=["time_slot"],
        )
        for name, keys in (
            ("review", TOPIC_ORDER),
            ("change", MESSAGE_POSITION_COLUMNS),
        )
    }
    schema = join_reviews_with_metadata(
        stores["review"].read(), stores["change"].read()
    ).schema.toDDL()
    joined_table = KeyedTable(spark, f"{path}/pairs", schema, _PAIR_KEYS, once_per_key)
    candidate_buckets = F.explode(
        F.array(
            *(add_seconds("time_slot", step * within_seconds) for step in (-1, 0, 1))
        )
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        batch = materialize(batch, "messages")
        new_rows = {
            name: batch.filter(F.col(name).isNotNull()).select(f"{name}.*")
            for name in streams
        }
        existing_reviews = stores["review"].rows_for(
            new_rows["change"].select(candidate_buckets.alias("time_slot"))
        )
        run_concurrently(
            spark,
            *(partial(stores[name].upsert, new_rows[name], label) for name in streams),
        )
        candidate_changes = stores["change"].rows_for(
            new_rows["review"].select(candidate_buckets.alias("time_slot"))
        )
        matches = join_reviews_with_metadata(
            new_rows["review"], candidate_changes, within_seconds
        )
        joined_table.upsert(
            matches.union(
                join_reviews_with_metadata(
                    existing_reviews, new_rows["change"], within_seconds
                )
            ),
            label,
        )

    review_side, change_side = (
        side.select(F.struct("*").alias(name)) for name, side in streams.items()
    )
    for_each_batch(
        review_side.unionByName(change_side, allowMissingColumns=True),
        process_batch,
        f"{path}/progress",
        every_seconds,
    )
    return joined_table.read()


def join_reviews_with_metadata(
    reviews: DataFrame,
    changes: DataFrame,
    within_seconds: int = 600,
    late_seconds: int | None = None,
    num_salts: int = 4,
    layout: ReviewFormat = CRAWLER_FORMAT,
) -> DataFrame:
    """Join each review with all of its metadata changes sent at most ``within_seconds`` before or after it.

    For a stream-stream join, set the watermark delay ``late_seconds`` so that Spark can evict old state;
    :func:`maintain_review_metadata_join` needs no watermark. The join key combines the review, a time bucket and a
    salt to avoid skew from popular movies or repeatedly delivered reviews.
    """
    url = F.col("film_critics_url")
    # Buckets are twice the join tolerance, so the time range that matches a change spans exactly two buckets.
    bucket_seconds = 2 * within_seconds
    candidate_buckets = [
        floor_to_interval(
            add_seconds("msg_time", sign * within_seconds), bucket_seconds
        )
        for sign in (-1, 1)
    ]
    review_side = reviews.select(
        *TOPIC_ORDER,
        "msg_time",
        "movieid",
        "reviewid",
        _content_length(reviews),
        F.substring_index("reviewid", "/", 1).alias("id_start"),
        floor_to_interval("msg_time", bucket_seconds).alias("slot"),
        F.pmod(F.hash(*TOPIC_ORDER), num_salts).alias("salt"),
    )
    change_side = changes.select(
        *MESSAGE_POSITION_COLUMNS, "msg_time", *METADATA_COLUMNS
    )
    change_side = change_side.filter(url.startswith(layout.url_prefix))
    if late_seconds is not None:
        review_side, change_side = (
            side.withWatermark("msg_time", f"{late_seconds} seconds")
            for side in (review_side, change_side)
        )
    change_side = (
        change_side.dropDuplicates([*MESSAGE_POSITION_COLUMNS, "msg_time"])
        .withColumn("url_rest", F.substr(url, F.lit(len(layout.url_prefix) + 1)))
        .withColumn("id_start", F.substring_index("url_rest", "/", 1))
        .withColumn("slot", F.explode(F.array(*candidate_buckets)))
        .withColumn("salt", F.explode(F.lit(list(range(num_salts)))))
    )

    key_conditions = [
        F.col(f"review.{key}") == F.col(f"change.{key}")
        for key in ("movieid", "id_start", "slot", "salt")
    ]
    tolerance = F.expr(f"INTERVAL {within_seconds:d} SECONDS")
    in_time_range = F.col("review.msg_time").between(
        F.col("change.msg_time") - tolerance, F.col("change.msg_time") + tolerance
    )
    url_matches_review = F.col("url_rest").startswith(F.concat("reviewid", F.lit("/")))
    joined = review_side.alias("review").join(
        change_side.alias("change"),
        [*key_conditions, in_time_range, url_matches_review],
    )
    return joined.select(
        F.col("review.msg_partition").alias("review_partition"),
        F.col("review.msg_offset").alias("review_offset"),
        "pos",
        F.col("topic").alias("change_topic"),
        F.col("change.msg_partition").alias("change_partition"),
        F.col("change.msg_offset").alias("change_offset"),
        "review.movieid",
        "reviewid",
        "title",
        "comment_rate",
        "content_chars",
    )


def _content_length(reviews: DataFrame) -> Column:
    return (
        F.length("content").alias("content_chars")
        if "content" in reviews.columns
        else F.col("content_chars")
    )
