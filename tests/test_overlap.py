"""Compare movie and account overlaps against brute force, with and without skew handling for large groups."""

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from cinelake.operators import overlap
from cinelake.operators.overlap import (
    find_overlaps,
    find_co_listed_movies,
    build_overlap_edges,
)
from tests.support import collect_sorted_rows

LIST_MEMBER_SCHEMA = "movieid string, doulist_url string"
RATING_SCHEMA = (
    "user_url string, movieid string, comment_time date, comment_rate string"
)


@pytest.fixture(
    params=[(1000, 32), (8, 32), (4, 3)],
    ids=["no crowds", "some crowds", "overfull signatures"],
)
def crowd_size(request, monkeypatch):
    monkeypatch.setattr(overlap, "SIGNATURE_LENGTH", request.param[1])
    monkeypatch.setattr(overlap, "BLOCK_ITEMS", 16)
    return request.param[0]


def test_co_listed_movies_match_brute_force(spark, crowd_size):
    rng = random.Random(9)
    members = [
        (str(rng.randrange(90)), f"list{int(rng.paretovariate(0.6))}")
        for _ in range(700)
    ]
    members += [(f"twin{i}", name) for i in range(20) for name in ("list1", "list2")]
    members += [(movie, f"pair{i}") for i in range(1500) for movie in ("0", "1")]
    lists_by_movie = defaultdict(set)
    for movie, name in members:
        lists_by_movie[movie].add(name)
    expected = []
    for movie, movie_lists in lists_by_movie.items():
        candidates = sorted(
            (-len(movie_lists & lists_by_movie[other]), other)
            for other in lists_by_movie
            if other != movie
        )
        for rank, (neg_overlap, other) in enumerate(candidates[:3], 1):
            if -neg_overlap >= 2:
                expected.append(
                    (
                        movie,
                        rank,
                        other,
                        -neg_overlap,
                        -neg_overlap / len(movie_lists | lists_by_movie[other]),
                    )
                )

    members_df = spark.createDataFrame(
        [*members, (None, "list1"), ("5", None)], LIST_MEMBER_SCHEMA
    )
    assert collect_sorted_rows(
        find_co_listed_movies(members_df, count=3, crowd_size=crowd_size)
    ) == sorted(expected)


def test_large_groups_with_varied_overlaps_are_not_expanded_into_pairs(spark):
    # Each of these movies is in 6 of 20 lists, which makes 39 million pairs with two lists in common.
    num_movies, rng = 8000, np.random.default_rng(3)
    is_listed = rng.permuted(np.tile(np.arange(20) < 6, (num_movies, 1)), axis=1)
    members_df = spark.createDataFrame(
        [(f"{movie:04d}", str(name)) for movie, name in np.argwhere(is_listed)],
        LIST_MEMBER_SCHEMA,
    )
    expected, expected_degrees = [], []
    for movie in range(num_movies):
        overlap_counts = is_listed[:, is_listed[movie]].sum(axis=1, dtype=np.int8)
        overlap_counts[movie] = 0
        top_matches = np.argsort(-overlap_counts, kind="stable")[:10]
        expected += [
            (f"{movie:04d}", rank, f"{other:04d}", overlap_counts[other])
            for rank, other in enumerate(top_matches, 1)
        ]
        expected_degrees.append((f"{movie:04d}", (overlap_counts >= 3).sum()))
    assert (
        collect_sorted_rows(find_co_listed_movies(members_df).drop("jaccard"))
        == expected
    )

    memberships = members_df.toDF("item", "subject")
    assert find_overlaps(memberships, 2, 11, 500).pairs.isEmpty()
    edges = build_overlap_edges(memberships, 3, 100)
    assert (
        collect_sorted_rows(edges.groupBy("item").sum("partners")) == expected_degrees
        and edges.count() < 30 * num_movies
    )
