import random

import numpy as np
import pytest

import corpus_pipeline
from cinelake.llm.queries import PACKING_TOKENIZER
from tests.llm.support import (
    load_reference_encoder,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

RNG = random.Random(26)
CLEAN, ORIGINAL, ITEM, HOST, LONG = (
    generate_prose(RNG, num_words) for num_words in (40, 60, 25, 40, 20_000)
)
# The token is a synthetic test value.
TEXT_WITH_SECRET = f'{HOST} token = "{"0a" * 20}"'
INPUT_ROWS = [
    *[(1, CLEAN)] * 2,
    (2, None),
    (3, ""),
    (4, ORIGINAL.upper()),
    (5, ORIGINAL),
    (6, f"{ORIGINAL} more"),
    (7, f"{generate_prose(RNG, 40)} {ITEM}"),
    (8, TEXT_WITH_SECRET),
    (None, LONG),
]
EXPECTED_ROWS = [
    (None, LONG),
    (1, CLEAN),
    (5, ORIGINAL),
    (8, f'{HOST} token = "[REDACTED]"'),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    schema = "doc_id long, text string, lang string, n_chars long"
    docs_df = spark.createDataFrame(
        [(doc_id, text, None, len(text or "")) for doc_id, text in INPUT_ROWS], schema
    )
    conflicting_cols = (
        "kept",
        "n_words",
        "contaminated",
        "credentials",
        "doc",
        "rank",
        "length",
    )
    add_conflicting_columns(docs_df, *conflicting_cols).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_stages_produce_expected_rows_and_preserve_schema(spark, corpus, monkeypatch):
    stage_outputs = []
    original_stage = corpus_pipeline.stage
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda *args: stage_outputs.append(original_stage(*args)) or stage_outputs[-1],
    )
    packed_df = corpus_pipeline.run(spark, corpus)

    assert [
        [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        for df in stage_outputs[:3]
    ] == [
        [None, 1, 1, 5, 6, 7, 8],
        [None, 1, 5, 7, 8],
        [None, 1, 5, 8],
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{corpus}/documents.parquet").dtypes
        for df in stage_outputs[:4]
    )
    assert collect_sorted_rows(stage_outputs[3]) == [
        (doc_id, text, None, len(text), *["mine"] * 8) for doc_id, text in EXPECTED_ROWS
    ]
    tokens_by_doc = {}
    encode = load_reference_encoder(PACKING_TOKENIZER)
    for doc_id, _, token_bytes in collect_sorted_rows(
        packed_df, "doc_id", "piece", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    assert tokens_by_doc == {
        doc_id: [*encode(text), 2] for doc_id, text in EXPECTED_ROWS
    }


def test_stages_handle_null_text_and_empty_input(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    blank_text_df = docs_df.filter("doc_id IN (2, 3)")
    assert [
        stage_fn(spark, blank_text_df, corpus).count()
        for _, stage_fn in corpus_pipeline.STAGES
    ] == [0, 2, 2, 2, 2]
    assert all(
        stage_fn(spark, docs_df.limit(0), corpus).isEmpty()
        for _, stage_fn in corpus_pipeline.STAGES
    )
