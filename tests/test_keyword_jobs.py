"""Tests that keyword jobs shuffle each text once and rank terms consistently regardless of a movie's text volume."""

import re

import pytest

from cinelake.jobs import Lake, write_keywords
from cinelake.operators.changes import route_changes
from cinelake.operators.keywords import extract_movie_keywords
from cinelake.operators.terms import cut_into_pairs
from cinelake.schemas import COMMENTS, REVIEW_STORE_SCHEMA, TABLE_SCHEMAS
from tests.builders import (
    make_cdc_event,
    make_cdc_messages,
    table,
    make_texts_df,
    make_words_df,
)
from tests.support import get_physical_plan, recorded_stages, collect_sorted_rows
from tests.test_keywords import brute_force_keywords
from tests.test_term_partitions import generate_corpus


def brute_force_keywords_by_scope(reviews, comments, stop_words, count):
    common_movie_ids = (
        {movie_id for movie_id, _ in reviews} & {movie_id for movie_id, _ in comments}
    ) - {None}
    texts_by_scope = {
        "review": reviews,
        "comment": comments,
        "join": [row for row in reviews + comments if row[0] in common_movie_ids],
    }
    return [
        (scope, *row)
        for scope, texts in texts_by_scope.items()
        for row in brute_force_keywords(texts, stop_words, count)
    ]


def count_text_shuffles(df):
    """Collect the DataFrame and count the shuffles that include the text column. Reused exchanges count once."""
    df.collect()
    plan = get_physical_plan(df, "formatted")
    executed_exchange_ids = re.findall(
        r" Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0]
    )
    return len(
        set(executed_exchange_ids)
        & set(re.findall(r"\((\d+)\) Exchange\nInput .*text#", plan))
    )


@pytest.fixture
def stores(spark, monkeypatch, tmp_path):
    """Return Parquet-backed reviews and comments, with the target task size lowered below the text volume per core."""
    monkeypatch.setattr("cinelake.operators.terms.TEXT_BYTES_PER_TASK", 500)
    reviews = [
        (f"{movie_id}-{review_id}", text)
        for review_id, (movie_id, text) in enumerate(generate_corpus(1))
    ]
    comments = [
        {"movieid": movie_id, "comment": text} for movie_id, text in generate_corpus(2)
    ]
    spark.createDataFrame(reviews, REVIEW_STORE_SCHEMA).write.parquet(
        str(tmp_path / "reviews")
    )
    table(spark, COMMENTS, comments).write.parquet(str(tmp_path / "comments"))
    return [
        spark.read.parquet(str(tmp_path / name)) for name in ("reviews", "comments")
    ]


@pytest.mark.parametrize("moves_rows", [False, True])
def test_keywords_match_brute_force_for_split_and_unsplit_movies(
    spark, monkeypatch, stored_files, moves_rows
):
    monkeypatch.setattr("cinelake.operators.leading_rows.TERMS_AT_ONCE", 400)
    null_key_rows = [(None, text) for _, text in generate_corpus(3)]
    reviews = [
        *generate_corpus(1),
        *null_key_rows,
        *[("reviewed", "w7 w8 " * 50)] * 9,
        *[("stopped", "w1 " * 99)] * 9,
        ("mute", None),
    ]
    comments = [
        *generate_corpus(2),
        *null_key_rows,
        ("stopped", ""),
        *[("mute", "w3 w9 w9 " * 50)] * 9,
    ]
    tokenizer = (
        (lambda df: cut_into_pairs(df.repartition(3))) if moves_rows else cut_into_pairs
    )
    result_df = extract_movie_keywords(
        make_texts_df(spark, reviews),
        make_texts_df(spark, comments),
        make_words_df(spark, "w1", ""),
        3,
        tokenizer,
    )
    assert sorted(collect_sorted_rows(result_df), key=repr) == sorted(
        brute_force_keywords_by_scope(reviews, comments, {"w1"}, 3), key=repr
    )
    assert not stored_files()


def test_keyword_job_shuffles_text_once(spark, like_a_cluster, monkeypatch, stores):
    monkeypatch.setattr(
        "cinelake.jobs.write_dataset", lambda keywords_df, *_: keywords_df
    )
    result_df = write_keywords(*stores, make_words_df(spark), "unused")
    assert count_text_shuffles(result_df) == 1
    assert collect_sorted_rows(result_df) == sorted(
        brute_force_keywords_by_scope(generate_corpus(1), generate_corpus(2), (), 20)
    )


def test_lake_refresh_shuffles_text_once(
    spark, like_a_cluster, monkeypatch, stores, tmp_path
):
    lake, (reviews_df, comments_df), shuffle_counts = (
        Lake(spark, str(tmp_path / "lake")),
        stores,
        [],
    )
    lake.reviews.seed(reviews_df)
    lake.replica.seed({COMMENTS.name: comments_df})
    original_append = lake.keywords.append

    def append_spy(keywords_df, edition):
        shuffle_counts.append(count_text_shuffles(keywords_df))
        original_append(keywords_df, edition)

    monkeypatch.setattr(lake.keywords, "append", append_spy)
    (tmp_path / "feed").mkdir()
    schemas = (TABLE_SCHEMAS[name] for name in ("cdc_messages", "review_messages"))
    streams = (
        spark.readStream.schema(schema).parquet(str(tmp_path / "feed"))
        for schema in schemas
    )
    assert collect_sorted_rows(lake.refresh(*streams, make_words_df(spark))) == sorted(
        brute_force_keywords_by_scope(generate_corpus(1), generate_corpus(2), (), 20)
    )
    assert shuffle_counts == [1]


def test_lake_refresh_scans_stores_once(spark, like_a_cluster, monkeypatch, tmp_path):
    monkeypatch.setattr("cinelake.operators.leading_rows.TERMS_AT_ONCE", 400)
    # Synthetic data: one hot movie key, null texts and movie IDs, a duplicate ID, and an update to a comment's movie ID.
    reviews = [("hot-1", "w1 w2"), ("a-1", "replaced"), ("a-2", None), ("b-1", "")]
    comments = [
        (1, "a", "replaced"),
        (2, "a", "w3"),
        (2, "a", "w3"),
        (3, None, "w4"),
        (None, "c", "w5"),
    ]
    comments += [
        (4, "c", None),
        *((comment_id, "hot", f"w{comment_id % 7}") for comment_id in range(10, 1010)),
    ]
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.reviews.seed(spark.createDataFrame(reviews, REVIEW_STORE_SCHEMA))
    lake.reviews.upsert(
        spark.createDataFrame([("a-1", "w2 w6")], REVIEW_STORE_SCHEMA), "edit"
    )
    lake.replica.seed(
        {
            COMMENTS.name: spark.createDataFrame(
                comments, "id bigint, movieid string, comment string"
            )
        }
    )
    update_event = make_cdc_event(
        COMMENTS.name, {"id": 1, "movieid": "b", "comment": "w1"}
    )
    lake.replica.apply(route_changes(make_cdc_messages(spark, [update_event])), "edit")

    (tmp_path / "feed").mkdir()
    schemas = (TABLE_SCHEMAS[name] for name in ("cdc_messages", "review_messages"))
    streams = (
        spark.readStream.schema(schema).parquet(str(tmp_path / "feed"))
        for schema in schemas
    )
    with recorded_stages(spark) as stages:
        result_df = lake.refresh(*streams, make_words_df(spark))

    current_reviews = [("hot", "w1 w2"), ("a", "w2 w6"), ("a", None), ("b", "")]
    current_comments = [
        ("b", "w1"),
        *((movie_id, text) for _, movie_id, text in comments[1:] if movie_id),
    ]
    assert collect_sorted_rows(result_df) == sorted(
        brute_force_keywords_by_scope(current_reviews, current_comments, (), 20)
    )
    assert sum(stage.inputRecords() for stage in stages) // len(comments) == 1
