"""Keyword extraction, run standalone or after CDC replication and review ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.changes import PRODUCTION_CAPTURE, Capture
from cinelake.operators.keywords import KEYWORD_COUNT, extract_movie_keywords
from cinelake.operators.terms import (
    Tokenizer,
    cut_into_pairs,
    select_movie_texts,
    select_review_texts,
)
from cinelake.schemas import COMMENTS
from cinelake.sinks.batch_log import BatchLog
from cinelake.sinks.datasets import write_dataset
from cinelake.sinks.stores import ReviewStore
from cinelake.streaming.replication import CONSUMER_GROUP, Replica, replicate
from cinelake.streaming.review_ingest import ingest_reviews
from cinelake.workspace import run_concurrently, materialize_shuffles


def write_keywords(
    reviews: DataFrame,
    comments: DataFrame,
    stop_words: DataFrame,
    output_path: str,
    count: int = KEYWORD_COUNT,
    overwrite: bool = False,
    tokenizer: Tokenizer = cut_into_pairs,
) -> DataFrame:
    """Append to or overwrite ``output_path`` with each movie's keywords in all three scopes, and return the dataset."""
    texts = select_review_texts(reviews, deal=False), select_movie_texts(
        comments, "comment", deal=False
    )
    return write_dataset(
        extract_movie_keywords(*texts, stop_words, count, tokenizer),
        output_path,
        ["scope"],
        overwrite,
    )


class Lake:
    """The root folder for all pipeline outputs: ``replica``, ``reviews``, ``metrics`` and ``keywords``."""

    def __init__(
        self, spark: SparkSession, path: str, capture: Capture = PRODUCTION_CAPTURE
    ):
        self._spark = spark
        self._capture = capture
        self._path = path
        self.replica = Replica(spark, f"{path}/replica", capture)
        self.reviews = ReviewStore(spark, f"{path}/reviews")
        self.keywords = BatchLog(
            spark,
            f"{path}/keywords",
            "scope string, movieid string, rank int, term string, score double",
        )

    def refresh(
        self,
        cdc_messages: DataFrame,
        review_messages: DataFrame,
        stop_words: DataFrame,
        group: str = CONSUMER_GROUP,
        load_time: datetime | None = None,
        count: int = KEYWORD_COUNT,
        tokenizer: Tokenizer = cut_into_pairs,
    ) -> DataFrame:
        """Ingest new messages from both streams, then rank and return keywords from the updated stores.

        Each call writes its keywords as a new numbered version, so readers never see a partial write.
        """
        path = self._path
        run_concurrently(
            self._spark,
            lambda: replicate(
                cdc_messages, f"{path}/replica", group, load_time, self._capture
            ),
            lambda: ingest_reviews(
                review_messages,
                f"{path}/reviews",
                f"{path}/metrics",
                f"{path}/review_progress",
            ),
        )
        # Ranking computes per-movie sizes in one query and term counts in another, so materialize the merged stores
        # once for both. Caching is unsuitable because it prevents Spark from reusing downstream shuffles.
        reviews = materialize_shuffles(
            select_review_texts(self.reviews.read(), deal=False)
        )
        comments = materialize_shuffles(
            select_movie_texts(self.replica.read(COMMENTS.name), "comment", deal=False)
        )
        version = f"{max(map(int, self.keywords.labels()), default=0) + 1:06d}"
        self.keywords.append(
            extract_movie_keywords(reviews, comments, stop_words, count, tokenizer),
            version,
        )
        return self.keywords.read(version)
