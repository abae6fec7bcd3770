"""Executor-side Arrow functions for finding the top terms per group.

A corpus has nearly as many term counts as characters, so counts stay in the bucket (``part``) that produced them. Only
a bucket's vocabulary is shuffled by term, and each term's document frequency is sent back. Both are exchanged in
chunks, one per ``sender`` and destination bucket. A chunk is a slice of a single array, so the cost per term does not
depend on the number of buckets.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ROWS_AT_ONCE = 1 << 19
TERMS_AT_ONCE = 3 << 19
VOCABULARY_CHUNK_SCHEMA = (
    "part int, sender int, terms binary, numbers binary, counts binary"
)
FREQUENCY_SCHEMA = "part int, sender int, numbers binary"

_STOP_WORDS_SENDER_ID = -1


def count_bucket_terms(
    texts: pa.Table, scopes: Sequence[str], num_term_buckets: int
) -> pa.Table:
    """Count a bucket's ``movieid, terms``, returning its vocabulary chunks and one row of packed ``counts``.

    All occurrences of a term in a movie must be in the same bucket.
    """
    terms, text_idx = pc.list_flatten(
        texts["terms"]
    ).combine_chunks(), pc.list_parent_indices(texts["terms"])
    terms, text_idx = terms.drop_null(), text_idx.filter(terms.is_valid()).to_numpy()
    (movie_idx, movies), (term_idx, terms) = _dictionary_encode(
        texts["movieid"].combine_chunks()
    ), _dictionary_encode(terms)
    order, term_buckets = _partition_terms(terms, num_term_buckets)
    term_idx, terms = _invert_permutation(order)[term_idx], terms.take(order)
    movie_idx, term_idx, counts = _sum_term_counts(
        movie_idx, text_idx, term_idx, [texts[scope].to_numpy() for scope in scopes]
    )
    doc_freqs = [np.bincount(term_idx[tf > 0], minlength=len(terms)) for tf in counts]
    bucket_id = texts["part"][0].as_py()
    packed_counts = _pack_arrays(
        [movies, terms, *map(_downcast, [movie_idx, np.bincount(term_idx), *counts])]
    )
    counts_row = pa.table(
        {"part": pa.array([bucket_id], pa.int32()), "counts": [packed_counts]}
    )
    return pa.concat_tables(
        [
            pa.table(
                _build_vocabulary_chunks(terms, term_buckets, doc_freqs, bucket_id)
            ),
            counts_row,
        ],
        promote_options="default",
    )


def partition_stop_words(
    batches: Iterator[pa.RecordBatch], scopes: Sequence[str], num_term_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks that route each stop ``word`` to the bucket that aggregates its document frequency."""
    for batch in batches:
        words = batch["word"].drop_null()
        order, term_buckets = _partition_terms(words, num_term_buckets)
        yield _build_vocabulary_chunks(
            words.take(order),
            term_buckets,
            [np.zeros(len(words), np.int64)] * len(scopes),
            _STOP_WORDS_SENDER_ID,
        )


def sum_document_frequencies(group: pa.Table, scopes: Sequence[str]) -> pa.Table:
    """Return each chunk's global document frequencies per scope, keyed by its sender. Stop words get 0."""
    chunks = group.drop_columns("counts").filter(group["terms"].is_valid())
    lengths, *partial_freqs = (
        _from_binary_array(chunks["numbers"], np.uint32).reshape(-1, 1 + len(scopes)).T
    )
    term_idx, terms = _dictionary_encode(
        _to_binary_array(_from_binary_array(chunks["terms"]), np.cumsum(lengths))
    )
    chunk_sizes = pc.binary_length(chunks["numbers"]).to_numpy() // (
        4 + 4 * len(scopes)
    )
    is_stop_chunk = chunks["sender"].to_numpy() == _STOP_WORDS_SENDER_ID
    doc_freqs = np.column_stack(
        [np.bincount(term_idx, freqs, len(terms)) for freqs in partial_freqs]
    ).astype(np.uint32)
    doc_freqs[term_idx[np.repeat(is_stop_chunk, chunk_sizes)]] = 0
    packed_freqs = _to_binary_array(
        doc_freqs.take(term_idx, axis=0), np.cumsum(chunk_sizes) * 4 * len(scopes)
    )
    return pa.table(
        {"part": chunks["sender"], "sender": chunks["part"], "numbers": packed_freqs}
    ).filter(~is_stop_chunk)


def count_terms_per_movie(
    group: pa.Table, frequencies: pa.Table, scopes: Sequence[str]
) -> pa.Table:
    """Count the distinct terms per movie and scope within a bucket."""
    if not len(frequencies):
        return pa.table({})
    movies, _, counts = _unpack_counts_by_scope(group, frequencies)
    term_counts = {
        scope: np.bincount(movie_idx, minlength=len(movies))
        for scope, (movie_idx, *_) in zip(scopes, counts)
    }
    return pa.table({"movieid": movies, **term_counts})


def score_top_terms(
    group: pa.Table, frequencies: pa.Table, scopes: Sequence[str], count: int
) -> pa.Table:
    """Return each movie's top terms in a bucket. ``frequencies`` also holds per-scope movie counts in ``movies``."""
    if not len(frequencies):
        return pa.table({})
    (movies, terms, counts), results = _unpack_counts_by_scope(group, frequencies), []
    for scope, movie_count, (movie_idx, term_idx, tf, doc_freq) in zip(
        scopes, frequencies["movies"][0].as_py(), counts
    ):
        idf = np.log((movie_count + 1) / (doc_freq + 1.0)) + 1
        score = np.floor(tf * idf[term_idx] * 1e6 + 0.5) / 1e6
        top_idx, _ = _top_n_indices(
            movie_idx.astype(np.int64),
            score,
            lambda idx: terms.take(term_idx[idx]),
            count,
        )
        columns = (
            movies.take(movie_idx[top_idx]),
            terms.take(term_idx[top_idx]),
            score[top_idx],
            pa.repeat(scope, len(top_idx)),
        )
        results.append(
            pa.table(list(columns), names=["movieid", "term", "score", "scope"])
        )
    return pa.concat_tables(results)


def thin_out(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    measure: str,
    count: int,
    summed: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Keep at least the top ``count`` rows per group, ordered by descending ``measure`` and then by ``term``.

    ``measure`` must be positive. Per-group totals of the ``summed`` columns are preserved.
    """
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= ROWS_AT_ONCE:
            buffer = [
                _select_top_rows(
                    pa.concat_batches(buffer), keys, measure, count, summed
                )
            ]
            buffered_rows = len(buffer[0])
            if buffered_rows >= ROWS_AT_ONCE // 2:
                yield buffer.pop()
                buffered_rows = 0
    if buffered_rows:
        yield _select_top_rows(pa.concat_batches(buffer), keys, measure, count, summed)


def _select_top_rows(
    batch: pa.RecordBatch,
    keys: Sequence[str],
    measure: str,
    count: int,
    summed: Sequence[str],
) -> pa.RecordBatch:
    group_ids = np.zeros(len(batch), np.int64)
    for key in keys:
        group_ids = pd.factorize(group_ids << 32 | _dictionary_encode(batch[key])[0])[0]
    top_idx, ranks = _top_n_indices(
        group_ids, batch[measure].to_numpy(), batch["term"].take, count
    )
    top_rows = batch.take(top_idx)
    for name in summed:
        sums = np.bincount(group_ids, batch[name].to_numpy()).astype(np.int64)[
            group_ids[top_idx]
        ] * (ranks == 0)
        top_rows = top_rows.set_column(
            batch.schema.get_field_index(name), batch.field(name), pa.array(sums)
        )
    return top_rows


def _top_n_indices(
    group_ids: np.ndarray,
    measure: np.ndarray,
    get_terms: Callable[[np.ndarray], pa.Array],
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the top ``count`` rows per group and their zero-based ranks."""
    # Positive floats sort like their bit patterns. Rounding can only add ties, and ties at the cutoff stay candidates.
    approx_keys = (group_ids << 32) - measure.astype(np.float32).view(np.int32)
    group_sizes = np.bincount(group_ids)
    cutoffs = np.sort(approx_keys)[
        np.cumsum(group_sizes) - group_sizes + np.minimum(group_sizes, count) - 1
    ]
    indices = np.flatnonzero(approx_keys <= cutoffs[group_ids])
    candidates = pa.record_batch(
        {
            "group": group_ids[indices],
            "measure": measure[indices],
            "term": get_terms(indices),
        }
    )
    indices = indices[
        pc.sort_indices(
            candidates,
            [("group", "ascending"), ("measure", "descending"), ("term", "ascending")],
        )
    ]
    ranks = np.arange(len(indices)) - np.searchsorted(
        group_ids[indices], group_ids[indices]
    )
    return indices[ranks < count], ranks[ranks < count]


def _sum_term_counts(
    movie_idx: np.ndarray,
    text_idx: np.ndarray,
    term: np.ndarray,
    weights: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sum occurrence weights per movie and term, sorted by term. ``movie_idx`` and ``weights`` are indexed by text."""
    movie_order = np.argsort(movie_idx)
    keys = np.sort(term << 32 | _invert_permutation(movie_order)[text_idx])
    term, text_idx = keys >> 32, movie_order[keys & 0xFFFFFFFF]
    run_ends = np.flatnonzero(np.diff(term << 32 | movie_idx[text_idx], append=-1))
    sums = [
        np.diff(np.cumsum(weight[text_idx], dtype=np.int64)[run_ends], prepend=0)
        for weight in weights
    ]
    return movie_idx[text_idx[run_ends]], term[run_ends], sums


def _unpack_counts_by_scope(
    group: pa.Table, frequencies: pa.Table
) -> tuple[pa.Array, pa.Array, Iterator[tuple]]:
    """Return a bucket's movies, terms and per-scope ``movie_idx, term_idx, tf, doc_freq``, without stop word counts."""
    stream = pa.ipc.open_stream(
        _from_binary_array(group["counts"].drop_null()),
        options=pa.ipc.IpcReadOptions(use_threads=False),
    )
    movies, terms, *numeric_arrays = (
        column.values for column in stream.read_next_batch().columns
    )
    movie_idx, run_lengths, *counts = (values.to_numpy() for values in numeric_arrays)
    term_idx = np.repeat(np.arange(len(terms)), run_lengths)
    doc_freqs = (
        _from_binary_array(frequencies.sort_by("sender")["numbers"], np.uint32)
        .reshape(len(terms), len(counts))
        .T
    )

    def filter_scope_counts(tf: np.ndarray, doc_freq: np.ndarray) -> tuple:
        indices = np.flatnonzero((tf > 0) & (doc_freq > 0)[term_idx])
        return movie_idx[indices], term_idx[indices], tf[indices], doc_freq

    return movies, terms, map(filter_scope_counts, counts, doc_freqs)


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = pc.dictionary_encode(values, null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _partition_terms(
    terms: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition terms, returning the indices that sort them by bucket and their bucket IDs in that order.

    Document frequencies are matched by position, so the order depends only on the terms and is stable across retries.
    """
    data = _from_binary_array(terms)
    lengths = pc.binary_length(terms).to_numpy()
    end_offsets = np.cumsum(lengths)
    byte_positions = np.arange(len(data)) - np.repeat(end_offsets - lengths, lengths)
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(pd.util.hash_array(byte_positions << 8 | data))
    )
    hashes = (
        pd.util.hash_array(
            prefix_sums[end_offsets] - prefix_sums[end_offsets - lengths]
        )
        >> 32
    )
    keys = pa.record_batch({"hash": hashes, "term": terms})
    order = (
        pc.sort_indices(keys, [("hash", "ascending"), ("term", "ascending")])
        .to_numpy()
        .astype(np.int64)
    )
    return order, (hashes[order] * num_buckets >> 32).astype(np.int32)


def _build_vocabulary_chunks(
    terms: pa.Array,
    term_buckets: np.ndarray,
    doc_freqs: Sequence[np.ndarray],
    sender: int,
) -> pa.RecordBatch:
    """Build one chunk per destination bucket: term bytes, plus lengths and document frequencies in ``numbers``."""
    chunk_ends = np.flatnonzero(np.diff(term_buckets, append=-1))
    lengths = pc.binary_length(terms).to_numpy()
    term_stats = np.column_stack([lengths, *doc_freqs]).astype(np.uint32)
    return pa.record_batch(
        {
            "part": term_buckets[chunk_ends],
            "sender": np.full(len(chunk_ends), sender, np.int32),
            "terms": _to_binary_array(
                _from_binary_array(terms), np.cumsum(lengths)[chunk_ends]
            ),
            "numbers": _to_binary_array(
                term_stats, (chunk_ends + 1) * 4 * term_stats.shape[1]
            ),
            "counts": pa.nulls(len(chunk_ends), pa.binary()),
        }
    )


def _pack_arrays(arrays: Sequence[pa.Array | np.ndarray]) -> bytes:
    """Serialize arrays of arbitrary lengths into one compressed Arrow IPC stream."""
    row = pa.record_batch(
        {
            str(i): pa.ListArray.from_arrays([0, len(array)], array)
            for i, array in enumerate(arrays)
        }
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(
        sink := pa.BufferOutputStream(), row.schema, options=options
    ) as writer:
        writer.write_batch(row)
    return sink.getvalue().to_pybytes()


def _to_binary_array(data: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    """Split the bytes of a NumPy array into Arrow binary values at ``end_offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.append(0, end_offsets).astype(np.int32)),
        pa.py_buffer(data.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(end_offsets), buffers)


def _from_binary_array(
    values: pa.Array | pa.ChunkedArray, kind: type = np.uint8
) -> np.ndarray:
    """Concatenate the bytes of all values into a NumPy array of dtype ``kind``."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values.cast(pa.binary())), b""
    )
    return np.frombuffer(concatenated[0].as_py(), kind)


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse
