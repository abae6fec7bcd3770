"""Synthetic documents and reference implementations for testing the operators."""

import os
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from cinelake.sources.tables import table_path
from tests.support import brute_force_components

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_prose(rng, num_words):
    """Generate text from random words that rarely repeat."""
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def make_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def add_conflicting_columns(df, *col_names):
    """Add string columns with the given names, plus one with a dotted name that requires quoting."""
    return df.withColumns(dict.fromkeys([*col_names, "odd.name"], F.lit("mine")))


def assert_columns_preserved(result_df, *col_names):
    assert result_df.select(*col_names, "`odd.name`").distinct().collect() == [
        ("mine",) * (len(col_names) + 1)
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)


def read_source_texts(data_dir, table="documents", key="doc_id", text="text"):
    return {
        row[key]: row[text] or ""
        for row in pq.read_table(table_path(data_dir, table)).to_pylist()
    }


def load_reference_encoder(filename):
    path = str(Path(os.environ["TOKENIZER_DIR"], filename))
    if filename.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(texts, threshold_pct):
    """Return, for each text, the lowest index in its connected component of near-duplicates (by Jaccard similarity)."""
    shingle_sets = list(map(shingle_set, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return [
        component_id
        for _, component_id, _ in brute_force_components(range(len(texts)), edges)
    ]


def brute_force_repeated_spans(texts, window_size):
    """Return, for each text, the byte spans covered by windows that occur more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    spans = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                mask[i : i + window_size] = b"x" * window_size
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans
