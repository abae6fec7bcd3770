"""Check queries with approximate or partially specified output against exact reference results."""

import numpy as np
import pandas as pd
import pytest

from cinelake.plans import (
    audience,
    audience_sql,
    catalogue,
    catalogue_sql,
    gc_logs,
    gc_logs_sql,
    keywords,
    keywords_sql,
    reviews,
    reviews_sql,
)
from tests.support import exact_page_rank, to_pandas, sql_to_pandas


def test_published_frames_preserve_order_within_each_file(spark, data_dir):
    published = to_pandas(reviews.sink_topic(spark, data_dir)).sort_values(
        ["msg_key", "pos"], ignore_index=True
    )
    expected = sql_to_pandas(data_dir, reviews_sql.PUBLISHED_FRAMES).sort_values(
        ["msg_key", "pos"], ignore_index=True
    )
    pd.testing.assert_frame_equal(published[expected.columns], expected)
    assert published.msg_partition.between(0, 5).all()
    assert (published.groupby("msg_key").msg_partition.nunique() == 1).all()
    assert (published.msg_offset >= 0).all() and not published.duplicated(
        ["msg_partition", "msg_offset"]
    ).any()
    assert published.groupby("msg_key").msg_offset.is_monotonic_increasing.all()


def test_document_parts_reassemble_into_full_documents(spark, data_dir, like_a_cluster):
    parts = to_pandas(keywords.comment_document_parts(spark, data_dir)).sort_values(
        "part"
    )
    expected = (
        sql_to_pandas(data_dir, keywords_sql.COMMENT_DOCUMENTS)
        .set_index("movieid")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        parts.groupby("movieid").agg({"comments": "sum", "content": "".join}), expected
    )


def test_movie_similarity_is_at_least_90_percent_of_exact_at_each_rank(spark, data_dir):
    actual = to_pandas(
        keywords.similar_movies_by_keywords(spark, data_dir)
    ).sort_values(["movieid", "rank"])
    exact = sql_to_pandas(data_dir, keywords_sql.KEYWORD_COSINE_SIMILARITIES)
    joined = actual.merge(
        exact, on=["movieid", "similar_movieid"], how="left", validate="one_to_one"
    )
    assert joined.similarity_x.tolist() == pytest.approx(joined.similarity_y.tolist())
    exact_top_k = (
        exact.sort_values(["movieid", "similarity"], ascending=[True, False])
        .groupby("movieid")
        .head(5)
    )
    assert actual.movieid.tolist() == exact_top_k.movieid.tolist()
    assert (
        actual.similarity.to_numpy() >= 0.9 * exact_top_k.similarity.to_numpy() - 2e-6
    ).all()
    assert (actual["rank"] == actual.groupby("movieid").cumcount() + 1).all()


def test_gc_pause_percentile_rank_error_is_within_half_a_point(spark, data_dir):
    actual = to_pandas(gc_logs.approx_gc_percentiles(spark, data_dir))
    events = sql_to_pandas(data_dir, gc_logs_sql.FLAGGED_EVENTS)
    events_by_role = events.groupby(
        events.path.str.split("/").str[-1].str.removesuffix("_gc.log")
    )
    assert sorted(zip(actual.role, actual.percent)) == [
        (role, percent) for role, _ in events_by_role for percent in (50, 95, 99)
    ]
    for row in actual.itertuples():
        role_events = events_by_role.get_group(row.role)
        assert (row.events, row.slow_events, row.max_real_s) == (
            len(role_events),
            role_events.is_slow.sum(),
            role_events.real_s.max(),
        )
        assert row.pause_s in set(role_events.real_s)
        assert 100 * (role_events.real_s < row.pause_s).mean() <= row.percent + 0.5
        assert 100 * (role_events.real_s <= row.pause_s).mean() >= row.percent - 0.5


def test_page_rank_is_within_one_percent(spark, data_dir):
    actual = to_pandas(catalogue.also_like_pagerank(spark, data_dir)).set_index(
        "movieid"
    )
    links = sql_to_pandas(data_dir, catalogue_sql.RELATED_LINKS)
    movies = sql_to_pandas(data_dir, catalogue_sql.MOVIES).movieid
    assert actual.pagerank.to_dict() == pytest.approx(
        exact_page_rank(movies, links.to_numpy()), rel=0.01
    )
    assert (
        actual.in_links[actual.in_links > 0].to_dict()
        == links.target.value_counts().to_dict()
    )
    assert (
        actual.out_links[actual.out_links > 0].to_dict()
        == links.source.value_counts().to_dict()
    )


def test_yearly_audience_is_within_tolerance(spark, data_dir):
    key_columns = ["movieid", "comment_year"]
    actual = (
        to_pandas(audience.approx_movie_audience(spark, data_dir))
        .set_index(key_columns)
        .sort_index()
    )
    exact = (
        sql_to_pandas(data_dir, audience_sql.EXACT_YEARLY_AUDIENCE)
        .set_index(key_columns)
        .sort_index()
    )
    pd.testing.assert_series_equal(actual.comments, exact.comments)
    assert ((actual - exact).abs() <= np.maximum(0.05 * exact, 1)).all(axis=None)


def test_genre_overlap_is_within_tolerance(spark, data_dir):
    key_columns = ["genre_a", "genre_b"]
    actual = (
        to_pandas(audience.approx_audience_overlap(spark, data_dir))
        .set_index(key_columns)
        .sort_index()
    )
    exact = (
        sql_to_pandas(data_dir, audience_sql.EXACT_GENRE_OVERLAP)
        .set_index(key_columns)
        .sort_index()
    )
    assert actual.index.tolist() == exact.index.tolist()
    assert (
        (actual - exact)
        .abs()
        .le(np.maximum(0.05 * exact.either_accounts, 2), axis=0)
        .all(axis=None)
    )
    assert actual.shared_accounts.between(0, actual.either_accounts).all()
