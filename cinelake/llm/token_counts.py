"""Exact token counting that avoids shuffling pre-tokens and skips most tokenizer calls."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cinelake.llm.frames import sanitize_text
from cinelake.llm.pretokens import (
    ID_BYTES,
    TokenizerBackend,
    TwoTierLookup,
    build_hash_table,
    most_frequent_pretokens,
    read_tokenizer,
)
from cinelake.llm.workers import (
    to_utf8_bytes,
    map_rows,
    map_text_batches,
    cache_per_worker,
)
from cinelake.operators.grouping import with_column_evaluated_once
from cinelake.workspace import repartition_small_input

TABLE_ENTRIES = 250_000
SAMPLE_DOCUMENTS = 10_000
SAMPLE_BYTES = 24 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    text_col: str = "text",
    table_entries: int = TABLE_ENTRIES,
) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizer library's count for the full text without added special tokens.

    ``tokenizer`` is a file accepted by :func:`read_tokenizer`. Null or empty text has 0 tokens. Rows are counted
    independently, so ids may be null or duplicated.
    """
    get_lookup = broadcast_token_lookup(docs, tokenizer, text_col, table_entries)
    n_tokens = map_text_batches(
        text_col, lambda texts: get_lookup().count(to_utf8_bytes(texts)), "long"
    )
    return with_column_evaluated_once(
        repartition_small_input(docs), "n_tokens", n_tokens
    )


def broadcast_token_lookup(
    docs: DataFrame,
    tokenizer: str,
    text_col: str = "text",
    table_entries: int = TABLE_ENTRIES,
    with_ids: bool = False,
) -> Callable[[], TwoTierLookup]:
    """Broadcast a lookup table of token counts, or token ids, for up to ``table_entries`` frequent pre-tokens.

    Each entry takes 50 to 110 bytes. Entries come from a sample of about :data:`SAMPLE_DOCUMENTS` texts, capped at
    :data:`SAMPLE_BYTES`. Sampling affects only performance, because workers run the tokenizer on lookup misses.
    """
    model = read_tokenizer(tokenizer)

    def build_entries(rows: Iterator[tuple[bytes]]) -> Iterator[tuple[bytes, bytes]]:
        sample, remaining_bytes = [], SAMPLE_BYTES
        for (data,) in rows:
            if len(data) <= remaining_bytes:
                sample.append(data)
                remaining_bytes -= len(data)
        top_pretokens = most_frequent_pretokens(sample, table_entries)
        return zip(top_pretokens, TokenizerBackend(*model).encode_inside(top_pretokens))

    texts = docs.select(sanitize_text(text_col).cast("binary").alias("data"))
    sampled_texts = texts.sample(
        SAMPLE_DOCUMENTS / max(docs.count(), SAMPLE_DOCUMENTS), seed=0
    )
    table = (
        map_rows(
            sampled_texts.repartition(1), build_entries, "pretoken binary, ids binary"
        )
        .toArrow()
        .to_pydict()
    )
    if with_ids:
        values = pa.array(table["ids"], pa.binary())
    else:
        values = pa.array([len(ids) // ID_BYTES for ids in table["ids"]], pa.uint8())
    return cache_per_worker(
        docs.sparkSession,
        TwoTierLookup,
        model,
        *build_hash_table(table["pretoken"]),
        values,
    )
