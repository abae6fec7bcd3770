"""Evaluate models on held-out rows from the test tables and from synthetic data."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import LDA
from pyspark.sql import functions as F

from cinelake.models.clusters import cluster_by_stars
from cinelake.models.genres import predict_genres
from cinelake.models.paid_accounts import (
    build_account_features,
    get_latest_account_labels,
    score_accounts,
)
from cinelake.models.ratings import predict_stars
from cinelake.models.sentiment import (
    train_sentiment_model,
    load_or_train_sentiment_model,
    score_sentiment,
)
from cinelake.models.topics import infer_movie_topics
from cinelake.plans import keywords, keywords_sql
from cinelake.schemas import ACCOUNT_CHECK_SCHEMA, CATALOGUE, COMMENTS, REVIEW_METADATA
from cinelake.sources.tables import read_table
from tests.builders import table, make_texts_df, make_words_df
from tests.support import compute_roc_auc, to_pandas, collect_sorted_rows, sql_to_pandas

RATING_SCHEMA = "user_url string, movieid string, stars int"
LABELED_TEXT_SCHEMA = "text string, label int"


def test_saved_sentiment_model_is_not_retrained(spark, tmp_path):
    train_df = spark.createDataFrame(
        [("good film", 1), ("bad film", 0), (None, 1), ("bad", None)] * 5,
        LABELED_TEXT_SCHEMA,
    )
    test_df = make_texts_df(spark, [("1", "GOOD"), ("2", "never seen"), ("3", "bad")])
    initial_scores = collect_sorted_rows(
        score_sentiment(test_df, load_or_train_sentiment_model(train_df, str(tmp_path)))
    )
    assert initial_scores[0][1] > initial_scores[1][1] > initial_scores[2][1]
    flipped_labels_df = train_df.withColumn("label", 1 - F.col("label"))
    assert (
        collect_sorted_rows(
            score_sentiment(
                test_df, load_or_train_sentiment_model(flipped_labels_df, str(tmp_path))
            )
        )
        == initial_scores
    )


def test_sentiment_is_neutral_without_training_data(spark):
    model = train_sentiment_model(spark.createDataFrame([], LABELED_TEXT_SCHEMA))
    assert collect_sorted_rows(
        score_sentiment(make_texts_df(spark, [("1", "any"), ("2", "")]), model)
    ) == [("1", 0.5), ("2", 0.5)]


def test_cold_start_predictions_fall_back_to_baseline_ratings(spark):
    ratings = [
        (f"u{n}", movie, stars)
        for n in range(20)
        for movie, stars in [("a", 5), ("b", 1)]
    ]
    train_df = spark.createDataFrame(ratings, RATING_SCHEMA)
    test_df = spark.createDataFrame(
        [("new", "a", None), ("new", "b", 5), ("new", "c", None)], RATING_SCHEMA
    )
    predicted = dict(
        collect_sorted_rows(predict_stars(train_df, test_df), "movieid", "predicted")
    )
    assert predicted == pytest.approx({"a": 5, "b": 1, "c": 3}, abs=0.2)
    assert collect_sorted_rows(
        predict_stars(train_df.limit(0), test_df).select("predicted").distinct()
    ) == [(3,)]


def test_movie_without_text_falls_back_to_most_common_genre(spark):
    genres = {"western": ("horse", 30), "noir": ("rain", 20), "war": ("tank", 20)}
    labeled_rows = [
        (f"{genre}{n}", genre, f"film {term}")
        for genre, (term, num_movies) in genres.items()
        for n in range(num_movies)
    ]
    train_df = spark.createDataFrame(
        [row[:2] for row in labeled_rows], "movieid string, genre string"
    )
    texts_df = make_texts_df(
        spark,
        [(movie, text) for movie, _, text in labeled_rows]
        + [("wet", "rain film"), ("mute", None)],
    )
    test_df = spark.createDataFrame([("mute",), ("wet",)], "movieid string")
    assert collect_sorted_rows(predict_genres(test_df, texts_df, train_df)) == [
        ("mute", "western"),
        ("wet", "noir"),
    ]
    assert collect_sorted_rows(
        predict_genres(test_df, texts_df, train_df.limit(0))
    ) == [("mute", None), ("wet", None)]


@pytest.mark.parametrize("shapes", [[], ["10%"], ["10%", "12.5%", "80%"]])
def test_few_distinct_rating_distributions_form_separate_clusters(spark, shapes):
    movies = [
        {
            "movieid": f"{share}{copy}",
            **{f"star_{stars}": share for stars in range(1, 6)},
        }
        for share in [*shapes, "n/a", None]
        for copy in range(3)
    ]
    actual = cluster_by_stars(table(spark, CATALOGUE, movies))
    assert collect_sorted_rows(actual, "cluster_size", "distance") == [
        (3, 0)
    ] * 3 * len(shapes)


def test_recovers_synthetic_topics(spark):
    rng = random.Random(13)
    topics = ["sea", "war", "love"]
    movies = [(topic, f"{topic}-{n % 10}") for topic in topics for n in range(100)]
    reviews = [
        (movie, [f"{topic}{rng.randrange(30)}" for _ in range(20)])
        for topic, movie in movies
    ]
    reviews += [("mute", []), ("stopped", ["the"])]
    tokenized = spark.createDataFrame(reviews, "movieid string, terms array<string>")
    topic_shares = to_pandas(
        infer_movie_topics(
            tokenized, make_words_df(spark, "the"), topics=5, common_share=0.5
        )
    )
    assert topic_shares.groupby("movieid").share.sum().tolist() == pytest.approx(
        [1] * 32
    )
    assert set(topic_shares[topic_shares.reviews == 0].movieid) == {"mute", "stopped"}
    for row in (
        topic_shares[topic_shares.reviews > 0]
        .sort_values("share")
        .groupby("movieid")
        .tail(1)
        .itertuples()
    ):
        assert all(term.startswith(row.movieid.split("-")[0]) for term in row.top_terms)


def test_recovers_topic_of_rare_terms(spark):
    rng = random.Random(17)
    common_terms = [f"common{n}" for n in range(5200)]
    reviews = [("usual", rng.sample(common_terms, 400)) for _ in range(200)]
    reviews += [("niche", [f"rare{n}" for n in range(200)]) for _ in range(5)]
    doc_freq = Counter(term for _, terms in reviews for term in terms)
    assert all(term.startswith("common") for term, _ in doc_freq.most_common(5000))
    tokenized = spark.createDataFrame(reviews, "movieid string, terms array<string>")
    topic_shares = to_pandas(
        infer_movie_topics(tokenized, make_words_df(spark), topics=6)
    )
    dominant_topic = (
        topic_shares[topic_shares.movieid == "niche"].nlargest(1, "share").iloc[0]
    )
    assert dominant_topic.reviews == 5 and all(
        term.startswith("rare") for term in dominant_topic.top_terms[:5]
    )


def test_lda_input_is_evenly_partitioned_across_cores(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    partition_sizes = []
    original_fit = LDA.fit

    def spy_fit(estimator, documents):
        partition_sizes.extend(
            size
            for _, size in documents.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(estimator, documents)

    monkeypatch.setattr(LDA, "fit", spy_fit)
    reviews = spark.range(1000 * num_cores).selectExpr(
        "string(id % 7) AS movieid", "array(string(id % 9)) AS terms"
    )
    topic_shares = to_pandas(
        infer_movie_topics(reviews, make_words_df(spark), topics=2, slots=64, passes=1)
    )
    assert topic_shares[topic_shares.topic == 0].reviews.sum() == 1000 * num_cores
    assert partition_sizes == pytest.approx([1000] * num_cores, rel=0.05)


def test_unlabeled_paid_accounts_score_high(spark):
    # All data is synthetic: genuine users, labeled paid accounts ("crew"), and unlabeled ones that post only twice ("hand").
    rng = random.Random(14)

    def make_comment(user, movie, day_offset, rating, text):
        comment_date = date(2020, 1, 1) + timedelta(day_offset)
        return {
            "user_url": user,
            "movieid": str(movie),
            "comment_time": comment_date,
            "comment_rate": rating,
            "comment": text,
        }

    comment_rows = [
        make_comment(
            f"user{n}",
            rng.randrange(30),
            rng.randrange(900),
            rng.choice("12233345"),
            f"own words {rng.random()}",
        )
        for n in range(300)
        for _ in range(rng.randrange(1, 8))
    ]
    comment_rows += [
        make_comment(f"crew{n}", movie, movie, "5", "a must-see film")
        for n in range(25)
        for movie in range(4)
    ]
    comment_rows += [
        make_comment(f"hand{n}", movie, movie, "5", "a must-see film")
        for n in range(10)
        for movie in range(2)
    ]
    comments = table(
        spark,
        COMMENTS,
        [*comment_rows, {}, {"user_url": "blank", "movieid": "unknown"}],
    )
    catalogue = table(
        spark,
        CATALOGUE,
        [{"movieid": str(movie), "site_rate": 4.0 + movie % 3} for movie in range(30)],
    )
    features = build_account_features(
        comments, table(spark, REVIEW_METADATA, []), catalogue
    )
    checks = [
        ("user0", "paid"),
        ("hand0", "genuine"),
        ("hand0", "unsure"),
        (None, "paid"),
    ]
    checks += [(f"crew{n}", "paid") for n in range(25)] + [
        (f"user{n}", "genuine") for n in range(150)
    ]
    labels = get_latest_account_labels(
        spark.createDataFrame(
            [(n, *check) for n, check in enumerate(checks)], ACCOUNT_CHECK_SCHEMA
        )
    )
    scored = to_pandas(score_accounts(features, labels))
    assert (
        set(scored[scored.paid.eq(True)].user_url.str[:4]) == {"crew"}
        and scored.p_paid.between(0, 1).all()
    )
    unlabeled = scored[scored.paid.isna()]
    assert (
        compute_roc_auc(unlabeled.user_url.str.startswith("hand"), unlabeled.p_paid)
        > 0.98
    )


def test_statistical_keywords_match_more_tags_than_dictionary_keywords(spark, data_dir):
    tag_list_sql = keywords_sql.split_list_sql("lower(tags)")
    tags = sql_to_pandas(
        data_dir,
        f"SELECT movieid, unnest({tag_list_sql}) AS term FROM ({keywords_sql.CURRENT_CATALOGUE})",
    )
    statistical_keywords = to_pandas(
        keywords.keywords_statistical_segmenter(spark, data_dir)
    )
    assert len(pd.merge(statistical_keywords, tags)) > len(
        pd.merge(sql_to_pandas(data_dir, keywords_sql.DICTIONARY_KEYWORDS), tags)
    )
