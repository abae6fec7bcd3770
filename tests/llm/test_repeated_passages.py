import hashlib
import os
import random

import pytest

from cinelake.llm import queries
from cinelake.llm.repeated_passages import remove_repeated_passages
from cinelake.llm.suffix_sorting import (
    choose_suffixes,
    multikey_quicksort,
    refine_suffixes,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    brute_force_repeated_spans,
    make_documents_df,
    read_source_texts,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows


def remove_spans(text, spans):
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def test_multikey_quicksort_returns_sort_order_and_lcp_array():
    rng = random.Random(20)
    strings = [
        rng.choice([b"", b"x" * 17])
        + bytes(rng.choices(b"\0a\xff", k=rng.randrange(9)))
        for _ in range(2000)
    ]
    order, lcp = multikey_quicksort(strings, 27)
    padded = [strings[i].ljust(27, b"\0") for i in order]
    assert sorted(order) == list(range(2000)) and padded == sorted(padded)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(padded, padded[1:])),
    ]


def test_each_window_has_one_suffix_at_same_offset_for_identical_windows():
    text = bytes(random.Random(21).choices(b"ab", k=300_000))
    sampled_suffixes = list(choose_suffixes(b"", text, 20, 13))
    for suffixes in (sampled_suffixes, refine_suffixes(sampled_suffixes, 20, 4)):
        starts, offset_by_window = [], {}
        for _, start, suffix_offset, context in suffixes:
            for pos in range(len(context) - 19):
                starts.append(start + pos)
                assert (
                    offset_by_window.setdefault(
                        context[pos : pos + 20], suffix_offset - pos
                    )
                    == suffix_offset - pos
                    >= 0
                )
        assert sorted(starts) == list(range(len(text) - 19))


@pytest.mark.parametrize(
    "length, bucket_suffixes",
    [(8, 50), (20, 8192), (60, 3)],
    ids=["full", "sparse", "crowded"],
)
def test_repeated_spans_match_brute_force(
    spark, like_a_cluster, length, bucket_suffixes
):
    rng = random.Random(length)
    alphabet = "ab\0é😀"
    source = "".join(rng.choices(alphabet, k=2 * length))

    def generate_fragment():
        start = rng.randrange(len(source))
        substring = source[start : start + rng.randrange(length)]
        return substring + "".join(rng.choices(alphabet + "cdefgh", k=rng.randrange(9)))

    texts = [
        None,
        "",
        "z" * length,
        "y" * (length + 1),
        "xw" * 3 * length,
        source[:length],
        source[length:],
    ]
    texts += [
        "".join(generate_fragment() for _ in range(rng.randrange(5))) for _ in range(80)
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), length, bucket_suffixes
    )
    expected = [
        (doc_id, spans, remove_spans(texts[doc_id], spans))
        for doc_id, spans in enumerate(brute_force_repeated_spans(texts, length))
    ]
    assert collect_sorted_rows(result_df, "doc_id", "removed", "kept_bytes") == expected


def test_finds_duplicate_windows_across_bucket_boundaries(spark, like_a_cluster):
    texts = [f"{letter}{'0123456789'}{letter}" for letter in "abcd"]
    docs_df = make_documents_df(spark, texts).repartitionByRange(4, "doc_id")
    assert collect_sorted_rows(
        remove_repeated_passages(docs_df, 10, bucket_suffixes=1), "kept_text"
    ) == [(2 * letter,) for letter in "abcd"]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(22)
    duplicate_text = generate_prose(rng, 80)
    long_text = generate_prose(rng, 80_000)
    shared_passage = generate_prose(rng, 80)
    input_rows = [
        (None, None),
        (None, f"é{shared_passage}"),
        (1, duplicate_text),
        (1, duplicate_text),
    ]
    input_rows += [(2, "short"), (2, "short"), (3, f"{long_text}©{shared_passage}")]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(input_rows, DOCUMENT_SCHEMA),
        "removed",
        "row",
        "start",
        "data",
    )
    result_df = remove_repeated_passages(docs_df)
    expected = [
        (None, ""),
        (None, "\ufffd"),
        (1, ""),
        (1, ""),
        (2, "short"),
        (2, "short"),
        (3, f"{long_text}\ufffd"),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "kept_text") == expected
    assert_columns_preserved(result_df, "row", "start", "data")
    assert remove_repeated_passages(docs_df.limit(0)).isEmpty()


def test_matches_brute_force_on_source_documents(spark, data_dir):
    # Use the smallest scale factor because brute force holds every window in memory.
    data_dir = os.path.join(os.path.dirname(data_dir), "sf0.001")
    texts = read_source_texts(data_dir)
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), brute_force_repeated_spans(texts.values(), 400)
    ):
        num_bytes = len(text.encode())
        kept_bytes = remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == sorted(
        expected
    )


def test_removes_shared_passages_of_at_least_400_bytes_regardless_of_word_count(
    spark, tmp_path
):
    # Synthetic passages: 100 words in 399 bytes, 100 words in 400 bytes, and one word of 400 bytes.
    below_threshold = " ".join(map(str, range(100, 200)))
    at_threshold = " ".join(map(str, range(200, 300))) + "."
    single_word = "".join(map(chr, range(0x100, 0x100 + 200)))
    texts = [
        f"{delimiter}{passage}{delimiter}"
        for passage in (below_threshold, at_threshold, single_word)
        for delimiter in "ab"
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (0, 401, 0, 0),
        (1, 401, 0, 0),
        *((doc_id, 402, 400, 1) for doc_id in range(2, 6)),
    ]
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_bytes", "n_removed", "n_spans")
        == expected
    )
