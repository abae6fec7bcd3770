"""The benchmark items and their corrupted copies are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm import queries
from cinelake.llm.decontamination import (
    ERROR_PERCENT,
    EXCERPT_CHARS,
    SHARD_BYTES,
    find_contamination,
)
from cinelake.llm.edit_search import PatternIndex
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    read_source_texts,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring of the text, using dynamic programming."""
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (text_chars != char))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def apply_random_edits(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("percent", [0, 1, 4, 10, 30])
def test_finds_all_matches_within_edit_distance_threshold(percent):
    # The last two characters have the same low byte as the first.
    rng, alphabet = random.Random(percent), "abcš乡"

    def generate_text(length):
        return "".join(rng.choices(alphabet, k=length))

    patterns = [generate_text(rng.choice([3, 12, 40, 64, 65, 150])) for _ in range(12)]
    variants = [
        apply_random_edits(rng, text, len(text) * percent // 70 + i % 2, alphabet)
        for i, text in enumerate(patterns * 5)
    ]
    texts = [
        "",
        *(
            generate_text(rng.choice([0, 50]))
            + variant
            + generate_text(rng.choice([0, 50]))
            for variant in variants
        ),
    ]
    texts += [
        half
        for text in patterns
        for half in (text[: len(text) // 2], text[len(text) // 2 :])
    ]
    for text, matches in zip(texts, PatternIndex(patterns, percent, 1).search(texts)):
        distances = enumerate(
            substring_edit_distance(pattern, text) for pattern in patterns
        )
        expected = [
            (i, distance)
            for i, distance in distances
            if 100 * distance <= percent * len(patterns[i])
        ]
        assert [match[:2] for match in matches] == expected
        assert all(
            substring_edit_distance(patterns[i], text[start:end]) == distance
            for i, distance, start, end in matches
        )


@pytest.mark.parametrize(
    "shard_bytes", [SHARD_BYTES, 300], ids=["broadcast whole", "in shards"]
)
def test_locates_leaks_in_edge_case_rows(spark, shard_bytes):
    rng = random.Random(14)
    item = "Which river, if any, flows through the old town of Exampleburg?"
    other_item = generate_prose(rng, 30)
    variant = "WHICH river -- if any --\nflows thru the old town of Exampleburg"
    benchmark_df = spark.createDataFrame(
        [(1, item), (1, item), (2, other_item), (3, None), (4, "Yes."), (5, "?" * 40)],
        BENCHMARK_ITEM_SCHEMA,
    )
    long_text = generate_prose(rng, 100_000)
    input_rows = [
        (None, f"😀 {variant}!"),
        (1, None),
        (2, "Yes."),
        (3, item[:40]),
        *[(4, f"{long_text} {other_item} {item}")] * 2,
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(input_rows, DOCUMENT_SCHEMA), "leaks", "item_id", "row"
    )
    result_df = find_contamination(docs_df, benchmark_df, shard_bytes=shard_bytes)
    other_start = len(long_text) + 1
    item_start = len(long_text) + len(other_item) + 2
    two_leaks_row = (
        4,
        True,
        [
            (1, True, 0, item_start, item_start + len(item) - 1),
            (2, True, 0, other_start, item_start - 1),
        ],
    )
    fuzzy_match_row = (None, True, [(1, True, 3, 2, 2 + len(variant))])
    clean_rows = [(doc_id, False, []) for doc_id in (1, 2, 3)]
    assert collect_sorted_rows(result_df, "doc_id", "contaminated", "leaks") == [
        fuzzy_match_row,
        *clean_rows,
        two_leaks_row,
        two_leaks_row,
    ]
    assert_columns_preserved(result_df, "item_id", "row")


def test_long_quotes_are_flagged_as_partial_leaks(spark):
    item = generate_prose(random.Random(15), 100)
    starts = range(0, len(item) - 150, 7)
    benchmark_df = spark.createDataFrame([(1, item)], BENCHMARK_ITEM_SCHEMA)
    docs_df = spark.createDataFrame(
        [(size, item[start : start + size]) for size in (80, 150) for start in starts],
        DOCUMENT_SCHEMA,
    )
    result_df = find_contamination(docs_df, benchmark_df)
    assert set(collect_sorted_rows(result_df, "doc_id", F.get("leaks.whole", 0))) == {
        (80, None),
        (150, False),
    }
    assert (
        find_contamination(docs_df, benchmark_df, excerpt_chars=None)
        .filter("contaminated")
        .isEmpty()
    )


@pytest.mark.parametrize("percent", [0, 4, ERROR_PERCENT])
def test_finds_excerpt_length_quotes_at_any_offset(spark, percent):
    rng = random.Random(16)
    items = list(
        enumerate(
            [
                generate_prose(rng, 50),
                " -- | -- ".join(
                    generate_prose(rng, 2).replace(" ", "")[:5] for _ in range(20)
                ),
            ]
        )
    )
    quotes = [
        (item_id, item[start : start + EXCERPT_CHARS])
        for item_id, item in items
        for start in range(len(item) - EXCERPT_CHARS + 1)
    ]
    docs_df = spark.createDataFrame(
        [(item_id, f"{'x' * 20}{quote}{'x' * 20}") for item_id, quote in quotes],
        DOCUMENT_SCHEMA,
    )
    result_df = find_contamination(
        docs_df,
        spark.createDataFrame(items, BENCHMARK_ITEM_SCHEMA),
        error_percent=percent,
    )
    assert collect_sorted_rows(result_df, "doc_id", "leaks.item_id") == [
        (item_id, [item_id]) for item_id, _ in quotes
    ]


def test_empty_inputs_produce_no_leaks(spark):
    docs_df = spark.createDataFrame(
        [(1, "some text that is long enough to be an item")], DOCUMENT_SCHEMA
    )
    assert collect_sorted_rows(
        find_contamination(docs_df, spark.createDataFrame([], BENCHMARK_ITEM_SCHEMA)),
        "contaminated",
    ) == [(False,)]
    assert find_contamination(
        docs_df.limit(0), docs_df.toDF("item_id", "text")
    ).isEmpty()


def test_finds_leaks_in_source_documents_without_hash_shuffle(spark, data_dir):
    def normalize_texts(texts):
        return {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text in sorted(texts.items())
        }

    items = normalize_texts(read_source_texts(data_dir, "benchmark", "item_id"))
    result_df = queries.benchmark_leaks(spark, data_dir)
    expected = [
        (doc_id, [i for i in items if items[i] in text])
        for doc_id, text in normalize_texts(read_source_texts(data_dir)).items()
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "leaks.item_id"
    ) == expected and any(leaks for _, leaks in expected)
    assert "hashpartitioning" not in get_physical_plan(result_df)
