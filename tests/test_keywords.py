import math
import random
from collections import Counter, defaultdict

import pytest

from cinelake.operators.documents import (
    build_document_parts,
    build_documents,
    join_documents,
)
from cinelake.operators.keywords import (
    extract_movie_keywords,
    format_keywords,
    extract_text_keywords,
    extract_title_weighted_keywords,
)
from tests.builders import make_texts_df, make_words_df
from tests.support import collect_sorted_rows


def brute_force_keywords(corpus, stop_words, count):
    term_counts = defaultdict(Counter)
    for movieid, text in corpus:
        term_counts[movieid].update(
            term for term in (text or "").split() if term not in stop_words
        )
    num_movies = sum(map(bool, term_counts.values()))
    doc_freq = Counter(term for terms in term_counts.values() for term in terms)
    for movieid, terms in term_counts.items():
        scores = {
            t: round(tf * (math.log((num_movies + 1) / (doc_freq[t] + 1)) + 1), 6)
            for t, tf in terms.items()
        }
        for rank, term in enumerate(
            sorted(scores, key=lambda term: (-scores[term], term))[:count], 1
        ):
            yield movieid, rank, term, scores[term]


def test_all_scopes_match_brute_force(spark, like_a_cluster):
    rng = random.Random(11)

    def make_sentence():
        return " ".join(
            f"w{int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(25))
        )

    def make_corpus(movies):
        sampled_movies = [
            rng.choice(["hot", str(rng.choice(movies)), str(rng.choice(movies))])
            for _ in range(150)
        ]
        return [(movie, make_sentence()) for movie in sampled_movies]

    reviews = [
        *make_corpus(range(40)),
        ("silent", None),
        ("stopped", "w2 w2"),
        ("", "w5"),
    ]
    comments = [
        *make_corpus(range(20, 60)),
        ("silent", "w9 w8"),
        ("stopped", ""),
        ("", "w5"),
    ]
    shared_movies = {movie for movie, _ in reviews} & {movie for movie, _ in comments}
    scopes = {
        "review": reviews,
        "comment": comments,
        "join": [row for row in reviews + comments if row[0] in shared_movies],
    }
    expected = [
        (scope, *row)
        for scope, corpus in scopes.items()
        for row in brute_force_keywords(corpus, {"w2"}, 3)
    ]
    stop_words = make_words_df(spark, "w2", "w2", "W1", " w3")
    actual = extract_movie_keywords(
        make_texts_df(spark, reviews),
        make_texts_df(spark, comments),
        stop_words,
        count=3,
    )
    assert collect_sorted_rows(actual) == sorted(expected)


def test_single_movie_keywords_rank_by_count_then_term(spark):
    keywords = extract_text_keywords(
        make_texts_df(spark, [("1", "zz bb"), ("1", "aa zz")]), make_words_df(spark)
    )
    assert collect_sorted_rows(format_keywords(keywords)) == [
        ("1", "[zz/2.000000, aa/1.000000, bb/1.000000]", 3)
    ]


def test_title_terms_have_double_weight(spark):
    titles = make_texts_df(spark, [("1", "title both")])
    bodies = make_texts_df(spark, [("1", "body both")])
    assert collect_sorted_rows(
        extract_title_weighted_keywords(titles, bodies, make_words_df(spark)),
        "rank",
        "term",
        "tf",
    ) == [
        (1, "both", 3),
        (2, "title", 2),
        (3, "body", 1),
    ]


def test_large_document_is_concatenated_in_order_with_bounded_part_size(
    spark, like_a_cluster, configure
):
    rows = [("hot", n, None if n % 7 == 0 else f"{n},") for n in range(500)] + [
        ("mute", 1, None),
        ("alone", 1, "x"),
    ]
    schema = "movieid string, id int, text string"
    shuffled_df = spark.createDataFrame(
        random.Random(1).sample(rows, len(rows)), schema
    )
    full_text = "".join(text or "" for movie, _, text in rows if movie == "hot")
    assert collect_sorted_rows(build_documents(shuffled_df, "id")) == [
        ("alone", 1, "x"),
        ("hot", 500, full_text),
        ("mute", 1, ""),
    ]
    right_df = spark.createDataFrame([("mute", 1, "😀"), ("absent", 1, "y")], schema)
    assert collect_sorted_rows(join_documents(shuffled_df, "id", right_df, "id")) == [
        ("mute", 0, 1, "😀")
    ]

    results = []
    for num_partitions in (4, 64):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        results.append(
            collect_sorted_rows(build_document_parts(shuffled_df, "id", part_bytes=100))
        )
    single_part, *hot_key_parts, empty_part = results[0]
    assert results[0] == results[1] and (single_part, empty_part) == (
        ("alone", 0, 1, "x"),
        ("mute", 0, 1, ""),
    )
    assert [part for _, part, *_ in hot_key_parts] == list(
        range(len(full_text) // 100 + 1)
    )
    assert "".join(content for *_, content in hot_key_parts) == full_text and all(
        len(content) < 104 for *_, content in hot_key_parts
    )
