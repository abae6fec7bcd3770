"""Split an Arrow batch of character runs into words or sliding windows, within a single task.

All runs in a batch are processed with vectorized NumPy operations, so there is no loop over texts or characters.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# One level per word length: the prefixes of that length and their costs (infinite if the prefix is not a word).
# A prefix is encoded as the index of its parent prefix, followed by the 21 bits of its last code point.
Trie = list[tuple[pd.Index, np.ndarray]]
Matches = Iterator[tuple[int, np.ndarray, np.ndarray]]
Strategy = Callable[[Matches, np.ndarray], np.ndarray]

# Higher than any word's negative log probability.
UNKNOWN_CHARACTER_COST = 40.0
# The intermediate arrays take about 30x as much memory as the text.
BYTES_AT_ONCE = 2 << 20


def build_trie(words: pa.Array, costs: np.ndarray) -> Trie:
    """Build a trie from non-empty words and their costs."""
    code_points, starts, ends = _to_code_points(words)
    positions, prefix_ids, trie = starts, np.zeros(len(starts), np.int64), []
    while positions.size:
        prefix_ids, unique_prefixes = pd.factorize(
            prefix_ids << 21 | code_points[positions]
        )
        is_complete = positions + 1 == ends
        prefix_costs = np.full(len(unique_prefixes), np.inf)
        prefix_costs[prefix_ids[is_complete]] = costs[is_complete]
        trie.append((pd.Index(unique_prefixes), prefix_costs))
        positions, ends, costs, prefix_ids = (
            values[~is_complete] for values in (positions + 1, ends, costs, prefix_ids)
        )
    return trie


def longest_match(matches: Matches, chars_left: np.ndarray) -> np.ndarray:
    """Return the length of the longest word starting at each position, or 1 if none matches."""
    steps = np.ones(len(chars_left), np.int32)
    for length, positions, _ in matches:
        steps[positions] = length
    return steps


def cheapest_path(matches: Matches, chars_left: np.ndarray) -> np.ndarray:
    """Return the first word's length on the minimum-cost path from each position to the end of its run (Viterbi)."""
    costs_by_length = {1: np.full(len(chars_left), UNKNOWN_CHARACTER_COST, np.float32)}
    for length, positions, costs in matches:
        costs_by_length.setdefault(
            length, np.full(len(chars_left), np.inf, np.float32)
        )[positions] = costs
    lengths = np.array(list(costs_by_length))
    word_costs = np.stack(list(costs_by_length.values()), axis=1)
    steps = np.ones(len(chars_left), np.int32)
    suffix_costs = np.zeros(len(chars_left) + 1)
    positions = np.flatnonzero(chars_left == 1)
    while positions.size:
        next_positions = np.where(
            lengths < chars_left[positions, None],
            positions[:, None] + lengths,
            len(chars_left),
        )
        path_costs = word_costs[positions] + suffix_costs[next_positions]
        steps[positions], suffix_costs[positions] = lengths[
            path_costs.argmin(axis=1)
        ], path_costs.min(axis=1)
        positions = positions[chars_left[positions - 1] > 1] - 1
    return steps


def segment_runs(
    texts: pa.ListArray, trie: Trie, strategy: Strategy, shortest: int
) -> pa.ListArray:
    """Segment each text's Han runs into words and keep other runs whole; drop terms below ``shortest`` characters."""
    runs = texts.flatten()
    if runs.nbytes > BYTES_AT_ONCE and len(texts) > 1:
        halves = texts[: len(texts) // 2], texts[len(texts) // 2 :]
        return pa.concat_arrays(
            [segment_runs(half, trie, strategy, shortest) for half in halves]
        )

    code_points, starts, ends = _to_code_points(runs)
    is_han = pc.match_substring_regex(runs, r"^\p{Han}").to_numpy(zero_copy_only=False)
    chars_left = np.maximum(
        np.repeat(ends * is_han, ends - starts) - np.arange(len(code_points)), 0
    )
    steps = strategy(_find_matches(trie, code_points, chars_left), chars_left)

    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[0] = is_boundary[ends] = True
    positions = starts[is_han]
    while positions.size:
        is_boundary[positions] = True
        positions = (positions + steps[positions])[
            steps[positions] < chars_left[positions]
        ]
    boundaries = np.flatnonzero(is_boundary)

    utf8_bytes = code_points.tobytes().decode("utf-32-le").encode()
    byte_offsets = np.append(
        np.flatnonzero(np.frombuffer(utf8_bytes, np.uint8) & 0xC0 != 0x80),
        len(utf8_bytes),
    ).astype(np.int32)
    terms = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(byte_offsets[boundaries]),
        pa.py_buffer(utf8_bytes),
    )
    is_long_enough = np.diff(boundaries) >= shortest
    text_offsets = np.append(0, ends)[
        np.append(0, np.cumsum(texts.value_lengths().to_numpy()))
    ]
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries[:-1][is_long_enough], text_offsets).astype(np.int32),
        terms.filter(is_long_enough),
    )


def bucket_windows(
    runs: pa.Array, window_size: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count zero-padded sliding windows and hash them by their first two code points into one row per bucket."""
    if runs.nbytes > BYTES_AT_ONCE and len(runs) > 1:
        yield from bucket_windows(runs[: len(runs) // 2], window_size, num_buckets)
        yield from bucket_windows(runs[len(runs) // 2 :], window_size, num_buckets)
    elif len(runs):
        code_points, starts, ends = _to_code_points(runs)
        chars_left = np.repeat(ends, ends - starts) - np.arange(len(code_points))
        windows = np.stack(
            [np.roll(code_points, -n) * (chars_left > n) for n in range(window_size)],
            axis=1,
        ).astype(np.int32)
        *_, (indices, counts) = _count_prefixes(windows, np.ones(len(windows)), 1)
        bucket_keys = (
            windows[indices, 0].astype(np.int64) << 21
            | windows[indices, min(1, window_size - 1)]
        )
        bucket_ids = (pd.util.hash_array(bucket_keys) % num_buckets).astype(np.int64)
        order = np.argsort(bucket_ids << 42 | bucket_keys)
        offsets = np.flatnonzero(
            np.diff(bucket_ids[order], prepend=-1, append=-1)
        ).astype(np.int32)
        packed_windows = pa.ListArray.from_arrays(
            offsets * window_size, windows[indices[order]].ravel()
        )
        columns = (
            bucket_ids[order[offsets[:-1]]].astype(np.int32),
            packed_windows,
            pa.ListArray.from_arrays(offsets, counts[order]),
        )
        yield pa.record_batch(list(columns), names=["bucket", "windows", "counts"])


def count_ngrams(bucket: pa.Table, window_size: int, least: int) -> pa.Table:
    """Count a bucket's window prefixes, keeping all unigrams and any longer n-grams seen ``least`` times or more."""
    windows, weights = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("windows", "counts")
    )
    windows = windows.reshape(-1, window_size)
    ngram_tables = []
    for length, (indices, counts) in enumerate(
        _count_prefixes(windows, weights, least), 1
    ):
        keep_mask = (windows[indices, length - 1] > 0) & (
            (counts >= least) | (length == 1)
        )
        words = (
            np.ascontiguousarray(windows[indices[keep_mask], :length])
            .view(f"U{length}")
            .ravel()
        )
        ngram_tables.append(
            pa.table(
                {"word": pa.array(words, pa.string()), "occurrences": counts[keep_mask]}
            )
        )
    return pa.concat_tables(ngram_tables)


def _count_prefixes(
    windows: np.ndarray, weights: np.ndarray, least: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a representative window index and the total weight of each prefix, by increasing prefix length.

    Prefixes with a total weight below ``least`` are not extended.
    """
    indices = np.arange(len(windows))
    prefix_ids = np.zeros(len(windows), np.int64)
    for code_points in windows.T:
        prefix_ids, unique_prefixes = pd.factorize(
            prefix_ids << 21 | code_points[indices]
        )
        representatives = np.zeros(len(unique_prefixes), np.int64)
        counts = np.bincount(prefix_ids, weights[indices]).astype(np.int64)
        representatives[prefix_ids] = indices
        yield representatives, counts
        is_frequent = counts[prefix_ids] >= least
        indices = indices[is_frequent]
        prefix_ids = prefix_ids[is_frequent]


def _find_matches(
    trie: Trie, code_points: np.ndarray, chars_left: np.ndarray
) -> Matches:
    """Yield the length, start positions and costs of matches that fit within their run, by increasing length."""
    positions = np.flatnonzero(chars_left)
    prefix_ids = np.zeros(len(positions), np.int64)
    for length, (prefix_index, costs) in enumerate(trie, 1):
        prefix_ids = prefix_index.get_indexer(
            prefix_ids << 21 | code_points[positions + length - 1]
        )
        is_word = (prefix_ids >= 0) & np.isfinite(costs[prefix_ids])
        if is_word.any():
            yield length, positions[is_word], costs[prefix_ids[is_word]]
        can_extend = (prefix_ids >= 0) & (chars_left[positions] > length)
        positions = positions[can_extend]
        prefix_ids = prefix_ids[can_extend]


def _to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points of all strings as one array, with each string's start and end offsets."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.string())), ""
    )[0].as_py()
    lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths)
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), ends - lengths, ends
