"""Term counts are independent of partitioning, and the number of tasks scales with input size."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest

from cinelake.models.genres import predict_genres
from cinelake.operators.keywords import (
    extract_movie_keywords,
    format_keywords,
    extract_text_keywords,
    build_word_clouds,
)
from cinelake.operators.leading_rows import count_bucket_terms
from cinelake.operators.terms import count_terms, cut_into_pairs
from cinelake.streaming.totals import maintain_term_counts
from tests.builders import make_texts_df, make_words_df
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    get_shuffle_write_bytes,
)
from tests.test_keywords import brute_force_keywords


def generate_corpus(seed):
    rng = random.Random(seed)
    movies = [rng.choice(["hot", str(rng.randrange(30))]) for _ in range(120)]
    return [
        (movie, " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(20)))
        for movie in movies
    ]


@pytest.fixture
def as_large_table(spark, monkeypatch, tmp_path):
    """Return a helper that writes a DataFrame to Parquet and patches the task size to give three tasks per core."""

    def write_and_reload(df):
        df.write.parquet(str(tmp_path / "table"))
        total_bytes = sum(
            file.stat().st_size for file in tmp_path.glob("table/*.parquet")
        )
        bytes_per_task = total_bytes // (3 * spark.sparkContext.defaultParallelism)
        monkeypatch.setattr(
            "cinelake.operators.terms.TEXT_BYTES_PER_TASK", bytes_per_task
        )
        return spark.read.parquet(str(tmp_path / "table"))

    return write_and_reload


def test_keywords_are_ranked_in_small_batches_without_materializing_counts(
    spark, monkeypatch, stored_files
):
    monkeypatch.setattr("cinelake.operators.leading_rows.TERMS_AT_ONCE", 50)
    monkeypatch.setattr("cinelake.operators.leading_rows.ROWS_AT_ONCE", 200)
    corpus = [*generate_corpus(1), ("silent", None), ("stopped", "w1")]
    keywords = extract_text_keywords(
        make_texts_df(spark, corpus), make_words_df(spark, "w1", None), count=4
    )
    assert collect_sorted_rows(keywords) == sorted(
        brute_force_keywords(corpus, {"w1"}, 4)
    )
    assert extract_text_keywords(
        make_texts_df(spark, [("stopped", "w1")]), make_words_df(spark, "w1")
    ).isEmpty()
    assert not stored_files()


def test_keyword_extraction_shuffles_vocabularies_by_term_instead_of_counts(
    spark, monkeypatch
):
    monkeypatch.setattr("cinelake.operators.leading_rows.TERMS_AT_ONCE", 30_000)
    rng = random.Random(7)
    characters = [chr(0x4E00 + n) for n in range(40)]
    corpus = [
        (str(rng.randrange(10**8)), "".join(rng.choices(characters, k=300)))
        for _ in range(2000)
    ]
    keywords = extract_text_keywords(
        make_texts_df(spark, corpus), make_words_df(spark), count=1
    )
    bigram_corpus = [
        (movie, " ".join(a + b for a, b in pairwise(text))) for movie, text in corpus
    ]
    assert collect_sorted_rows(keywords) == sorted(
        brute_force_keywords(bigram_corpus, (), 1)
    )
    assert get_shuffle_write_bytes(keywords) < 1.8 * sum(
        len(text.encode()) for _, text in corpus
    )


def test_retried_task_emits_vocabulary_in_deterministic_order():
    input_rows = [
        {"part": 3, "movieid": movie, "terms": text.split(), "tf": 1}
        for movie, text in generate_corpus(8)
    ]
    first_attempt, retry = (
        count_bucket_terms(pa.Table.from_pylist(rows), ["tf"], 5)
        for rows in (input_rows, input_rows[::-1])
    )
    assert first_attempt.drop_columns("counts") == retry.drop_columns("counts")


def test_formatted_keywords_break_many_ties_by_code_point_without_materializing_counts(
    spark, stored_files
):
    texts = make_texts_df(spark, [("1", f"𝐚{n}") for n in range(300)] + [("1", "ｚｚ")])
    formatted = format_keywords(
        extract_text_keywords(texts, make_words_df(spark), count=2)
    )
    assert collect_sorted_rows(formatted) == [("1", "[ｚｚ/1.000000, 𝐚0/1.000000]", 2)]
    assert not stored_files()


def test_maintained_term_count_partitions_scale_with_input_size(
    spark, tmp_path, as_large_table
):
    reviews = [
        (f"{movie}-{n}", text) for n, (movie, text) in enumerate(generate_corpus(2))
    ]
    stored_reviews = as_large_table(
        spark.createDataFrame(reviews, "row_key string, content string")
    )
    (tmp_path / "feed").mkdir()
    empty_stream = spark.readStream.schema(stored_reviews.schema).parquet(
        str(tmp_path / "feed")
    )
    counts = maintain_term_counts(
        empty_stream, stored_reviews, make_words_df(spark), str(tmp_path / "counts")
    )
    expected = Counter(
        (movie, term) for movie, text in generate_corpus(2) for term in text.split()
    )
    assert collect_sorted_rows(counts) == sorted(
        (*key, tf) for key, tf in expected.items()
    )
    assert counts.rdd.getNumPartitions() >= 3 * spark.sparkContext.defaultParallelism


def test_keywords_for_all_scopes_materialize_at_most_one_row_per_movie(
    spark, stored_files
):
    keywords = extract_movie_keywords(
        make_texts_df(spark, generate_corpus(3)),
        make_texts_df(spark, generate_corpus(4)),
        make_words_df(spark),
    )
    expected = sorted(brute_force_keywords(generate_corpus(4), (), 20))
    assert [
        row[1:] for row in collect_sorted_rows(keywords) if row[0] == "comment"
    ] == expected
    assert sum(file.num_rows for file in stored_files()) <= len(
        dict(generate_corpus(3))
    )


def test_keywords_and_movie_count_are_computed_in_one_pass(spark):
    keywords = extract_movie_keywords(
        make_texts_df(spark, generate_corpus(3)),
        make_texts_df(spark, generate_corpus(4)),
        make_words_df(spark),
    )
    keywords.collect()
    final_plan = get_physical_plan(keywords).split("== Initial Plan ==")[0]
    assert "ReusedExchange [part" in final_plan


def test_word_clouds_compute_per_movie_shares_across_shards_in_one_pass(
    spark, monkeypatch
):
    monkeypatch.setattr("cinelake.operators.terms._SIZING_SHARE", 0.5)
    monkeypatch.setattr("cinelake.operators.terms._TERMS_PER_SHARD", 100)
    monkeypatch.setattr("cinelake.operators.leading_rows.ROWS_AT_ONCE", 20)
    counts_by_movie = defaultdict(Counter)
    for movie, text in generate_corpus(5):
        counts_by_movie[movie].update(term for term in text.split() if term != "w1")
    expected = [
        (movie, rank, term, term_counts[term], term_counts[term] / term_counts.total())
        for movie, term_counts in sorted(counts_by_movie.items())
        for rank, term in enumerate(
            sorted(term_counts, key=lambda term: (-term_counts[term], term))[:3], 1
        )
    ]
    clouds = build_word_clouds(
        count_terms(
            cut_into_pairs(make_texts_df(spark, generate_corpus(5))),
            make_words_df(spark, "w1"),
        ),
        ["movieid"],
        3,
    )
    assert get_physical_plan(clouds).count("regexp_extract_all") == 1
    assert collect_sorted_rows(clouds) == expected


def test_genre_term_partitions_scale_with_input_size(
    spark, as_large_table, stored_files
):
    examples = spark.createDataFrame([("hot", "noir")], "movieid string, genre string")
    predictions = predict_genres(
        examples.select("movieid"),
        as_large_table(make_texts_df(spark, generate_corpus(6))),
        examples,
    )
    assert collect_sorted_rows(predictions) == [("hot", "noir")]
    file_row_counts = [file.num_rows for file in stored_files("movie-terms")]
    assert sum(file_row_counts) == len(
        {(movie, term) for movie, text in generate_corpus(6) for term in text.split()}
    )
    assert len(file_row_counts) > 2 * spark.sparkContext.defaultParallelism
