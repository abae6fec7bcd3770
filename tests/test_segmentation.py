import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake.models.segmenter import train_statistical_tokenizer
from cinelake.operators.segmentation import (
    score_ngram_cohesion,
    build_dictionary_tokenizer,
)
from cinelake.operators.terms import cut_into_pairs
from cinelake.operators.word_matching import (
    UNKNOWN_CHARACTER_COST,
    build_trie,
    cheapest_path,
    segment_runs,
    longest_match,
)
from cinelake.workspace import materialize
from tests.builders import make_texts_df, make_words_df
from tests.support import get_physical_plan, collect_sorted_rows

HAN_WORD_STRATEGY = st.text("山水火𠮷", min_size=1, max_size=4)
HAN_RUN_STRATEGY = st.text("山水火𠮷", min_size=1, max_size=14)


def segment_documents(documents, costs, strategy, min_length):
    trie = build_trie(
        pa.array(list(costs), pa.string()), np.array(list(costs.values()), float)
    )
    return segment_runs(
        pa.array(documents, pa.list_(pa.string())), trie, strategy, min_length
    ).to_pylist()


def segment_greedily(run, dictionary):
    if run.isascii():
        return [run] if run else []
    word = max(
        (word for word in dictionary if run.startswith(word)), key=len, default=run[0]
    )
    return [word, *segment_greedily(run[len(word) :], dictionary)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(HAN_RUN_STRATEGY | st.just("latin"))), st.sets(HAN_WORD_STRATEGY)
)
def test_longest_match_equals_greedy_reference(documents, dictionary):
    expected = [
        [
            word
            for run in runs
            for word in segment_greedily(run, dictionary)
            if len(word) > 1
        ]
        for runs in documents
    ]
    assert (
        segment_documents(documents, dict.fromkeys(dictionary, 0), longest_match, 2)
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(HAN_RUN_STRATEGY), st.dictionaries(HAN_WORD_STRATEGY, st.integers(1, 30))
)
def test_cheapest_path_minimizes_segmentation_cost(runs, costs):
    def get_word_cost(word):
        return costs.get(word, UNKNOWN_CHARACTER_COST if len(word) == 1 else np.inf)

    @cache
    def compute_min_cost(run):
        return min(
            (
                get_word_cost(run[:end]) + compute_min_cost(run[end:])
                for end in range(1, len(run) + 1)
            ),
            default=0,
        )

    for run, terms in zip(
        runs,
        segment_documents([[run] for run in runs], costs, cheapest_path, 1),
        strict=True,
    ):
        assert ("".join(terms), sum(map(get_word_cost, terms))) == (
            run,
            compute_min_cost(run),
        )


@pytest.mark.parametrize("broadcast_characters", [1000, 0], ids=["broadcast", "joined"])
def test_broadcast_and_joined_dictionaries_produce_same_tokens(
    spark, broadcast_characters
):
    dictionary = make_words_df(
        spark, "山水", "山水火", "山水火", "火山", "𠮷山", "", " 水火", "山ab"
    )
    documents = [
        ("1", "山水火山水 Ab山ab，火山"),
        ("2", "水火𠮷山"),
        ("3", None),
        ("4", "山，水"),
    ]
    tokenized = build_dictionary_tokenizer(dictionary, broadcast_characters)(
        make_texts_df(spark, documents)
    )
    assert collect_sorted_rows(tokenized) == [
        ("1", ["山水火", "山水", "ab", "ab", "火山"]),
        ("2", ["𠮷山"]),
        ("3", []),
        ("4", []),
    ]


def test_very_long_runs_are_fully_tokenized(spark):
    documents = make_texts_df(
        spark, [(str(i), "山水火" * 150_000 + "a" * 500_000) for i in range(3)]
    ).coalesce(1)
    size_columns = [F.size("terms"), F.length(F.element_at("terms", -1))]
    assert (
        collect_sorted_rows(
            build_dictionary_tokenizer(make_words_df(spark, "山水火"))(documents),
            *size_columns,
        )
        == [(150_001, 500_000)] * 3
    )
    assert (
        collect_sorted_rows(cut_into_pairs(documents), *size_columns)
        == [(450_000, 500_000)] * 3
    )


def test_statistical_tokenizer_finds_out_of_vocabulary_words(spark):
    # Generate a synthetic language and hold out a third of its words from the dictionary.
    rng = random.Random(8)
    characters = [chr(0x4E00 + i) for i in range(900)]
    vocabulary = sorted(
        {
            "".join(rng.choices(characters, k=rng.choice([2, 2, 3, 4])))
            for _ in range(450)
        }
    )
    dictionary = make_words_df(
        spark, *(word for i, word in enumerate(vocabulary) if i % 3)
    )
    sentences = [rng.choices(vocabulary, k=8) for _ in range(1300)]
    documents = [(f"{i:04}", "".join(sentence)) for i, sentence in enumerate(sentences)]
    train_df = make_texts_df(spark, documents[100:])
    test_df = make_texts_df(spark, documents[:100])

    def compute_recall(tokenizer):
        predicted_terms = [
            terms for _, terms in collect_sorted_rows(tokenizer(test_df))
        ]
        return np.mean(
            [
                word in terms
                for sentence, terms in zip(sentences, predicted_terms)
                for word in sentence
            ]
        )

    assert compute_recall(build_dictionary_tokenizer(dictionary)) < 0.75
    assert compute_recall(train_statistical_tokenizer(train_df, dictionary)) > 0.97


def test_frequent_ngrams_are_counted_exactly_without_explode(spark, monkeypatch):
    rng, plans = random.Random(9), []

    def spy_materialize(result, purpose):
        plans.append(get_physical_plan(result))
        return materialize(result, purpose)

    monkeypatch.setattr("cinelake.operators.segmentation.materialize", spy_materialize)
    monkeypatch.setattr("cinelake.operators.word_matching.BYTES_AT_ONCE", 200)
    texts = ["".join(rng.choices("山水火𠮷 ", k=30)) for _ in range(60)] + [
        "木",
        "",
        None,
    ]
    runs = [run for text in texts for run in (text or "").split()]
    counts = Counter(
        run[start : start + size]
        for run in runs
        for size in range(1, 5)
        for start in range(len(run) - size + 1)
    )
    expected = []
    for ngram, n in sorted(counts.items()):
        if n >= 3 and (
            split_counts := [
                (counts[ngram[:split]], counts[ngram[split:]])
                for split in range(1, len(ngram))
            ]
        ):
            cohesion = min(
                n * sum(map(len, runs)) / (prefix_count * suffix_count)
                for prefix_count, suffix_count in split_counts
            )
            expected.append(
                (ngram, n, cohesion, min(n / min(pair) for pair in split_counts))
            )
    assert (
        collect_sorted_rows(
            score_ngram_cohesion(
                make_texts_df(spark, [("1", text) for text in texts]), 3
            )
        )
        == expected
    )
    assert plans and not any("Generate" in plan for plan in plans)
