import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.llm import pretokens, queries
from cinelake.llm.pretokens import (
    TokenizerBackend,
    TwoTierLookup,
    build_hash_table,
    most_frequent_pretokens,
    read_tokenizer,
)
from cinelake.llm.token_counts import count_tokens
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    read_source_texts,
    load_reference_encoder,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\u00a0",
    "\u3000",
    "▁",
    "\x00",
    "\x1c",
    "the",
    "'s",
    "12",
    ".",
    "é",
    "好",
    "😀",
]
TEXT_FRAGMENTS += ["<s>", "<|endoftext|>", "fourteen_bytes", "fifteen___bytes"]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_two_tier_lookup_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(pretokens, "_CACHE_BYTES", 20_000)
    model = read_tokenizer(name)
    encode = load_reference_encoder(name)
    frequent_pretokens = most_frequent_pretokens(
        ["".join(random.Random(6).choices(TEXT_FRAGMENTS, k=30_000)).encode()], 100
    )
    packed_ids = TokenizerBackend(*model).encode_inside(frequent_pretokens)
    id_lookup = TwoTierLookup(
        model, *build_hash_table(frequent_pretokens), pa.array(packed_ids)
    )
    count_lookup = TwoTierLookup(
        model,
        *build_hash_table(frequent_pretokens),
        pa.array([len(buffer) // 4 for buffer in packed_ids], pa.uint8()),
    )

    @settings(max_examples=150, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
            | st.text(),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        utf8_texts = [text.encode() for text in texts]
        expected = list(map(encode, texts))
        assert [
            memoryview(buffer).cast("I").tolist()
            for buffer in id_lookup.encode(utf8_texts)
        ] == expected
        assert count_lookup.count(utf8_texts).tolist() == list(map(len, expected))

    assert_matches_reference()


def test_rank_based_merge_matches_reference_for_supported_characters():
    backend = TokenizerBackend(*read_tokenizer(queries.PACKING_TOKENIZER))
    encode = load_reference_encoder(queries.PACKING_TOKENIZER)
    texts = [f" {c}{c} a{c}'s{c}1{c}.{c}\n{c}" for c in map(chr, range(0x800))] + [
        generate_prose(random.Random(1), 5000)
    ]
    assert [backend._by_rank(text.encode()) for text in texts] == list(
        map(encode, texts)
    )
    assert (
        backend._by_rank("好".encode()) is backend._by_rank(b"a<|endoftext|>") is None
    )


def test_backend_encodes_only_cache_misses(monkeypatch):
    model = read_tokenizer(queries.COUNTING_TOKENIZER)
    backend_inputs = []
    lookup = TwoTierLookup(
        model, *build_hash_table([b" the"]), pa.array([1], pa.uint8())
    )
    monkeypatch.setattr(
        TokenizerBackend,
        "encode_inside",
        lambda _, misses: backend_inputs.extend(misses) or [bytes(4)] * len(misses),
    )
    assert [lookup.count([b"a the rare rare the"]).tolist() for _ in range(2)] == [
        [5],
        [5],
    ]
    assert backend_inputs == [b" rare"]


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    long_text = generate_prose(random.Random(7), 100_000)
    encode = load_reference_encoder(queries.COUNTING_TOKENIZER)
    input_rows = [
        (None, None),
        (1, "a  b"),
        (1, "a  b"),
        (2, ""),
        (3, long_text),
        (4, "好" * 50_000),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(input_rows, DOCUMENT_SCHEMA), "n_tokens", "data"
    )
    counts_df = count_tokens(docs_df, queries.COUNTING_TOKENIZER)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(encode(text or ""))) for doc_id, text in input_rows
    ]
    assert_columns_preserved(counts_df, "data")
    assert count_tokens(docs_df.limit(0), queries.COUNTING_TOKENIZER).isEmpty()


def test_token_counts_match_reference_without_hash_partitioning(spark, data_dir):
    counts_df = queries.token_counts(spark, data_dir)
    encode = load_reference_encoder(queries.COUNTING_TOKENIZER)
    expected_sizes = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in sorted(read_source_texts(data_dir).items())
    ]
    assert collect_sorted_rows(counts_df) == [
        (*row, row[2] > 4096) for row in expected_sizes
    ]
    assert "hashpartitioning" not in get_physical_plan(counts_df)
