"""Per-task routines for a sparse suffix array: select suffixes, sort a bucket of them, and find repeats.

A window is a substring of the minimum repeat length. Each window is assigned to one suffix that starts within its
first *stride* bytes, at an offset determined only by the window's content. Equal windows therefore have suffixes with
the same *prefix*, their first ``length - stride + 1`` bytes. A suffix record holds its *context* (the bytes of all its
windows) and the suffix's offset within it (the ``behind`` column). A stride of 1 gives the full suffix array.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

Span = tuple[bytes, int, int]
Suffix = tuple[bytes, int, int, bytes]

WORD_BYTES = 8

_POSITION_BITS = 18
_CONTEXT_CACHE_SIZE = 50_000


def choose_suffixes(
    row: bytes, text: bytes, length: int, stride: int
) -> Iterator[Suffix]:
    """Yield ``row, start, offset, context`` for each selected suffix, where ``start`` is the context's text position.

    Uses winnowing (Schleimer et al., 2003): among a window's first ``stride`` suffixes, select the one whose first
    64-bit word has the smallest hash.
    """
    batch_size = (1 << _POSITION_BITS) - stride
    for batch_start in range(0, len(text) - length + 1, batch_size):
        n_windows = min(batch_size, len(text) - length + 1 - batch_start)
        words = np.ndarray(n_windows + stride - 1, "<u8", text, batch_start, (1,))
        minima = (
            words * 0x9E3779B97F4A7C15 >> _POSITION_BITS << _POSITION_BITS
            | np.arange(len(words), dtype=np.uint64)
        )
        width = 1
        while step := min(width, stride - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = [0, *(np.flatnonzero(minima[1:] != minima[:-1]) + 1).tolist()]
        positions = (minima[run_starts] & (1 << _POSITION_BITS) - 1).tolist()
        for start, end, position in zip(
            run_starts, [*run_starts[1:], n_windows], positions
        ):
            yield row, batch_start + start, position - start, text[
                batch_start + start : batch_start + end + length - 1
            ]


def refine_suffixes(
    suffixes: Iterable[Suffix], length: int, stride: int
) -> Iterator[Suffix]:
    """Lengthen prefixes by reassigning windows to suffixes that start multiples of a shorter ``stride`` earlier."""
    for row, start, offset, context in suffixes:
        for position in range(offset, -1, -stride):
            first = max(position - stride + 1, 0)
            last = min(position, len(context) - length)
            if first <= last:
                yield row, start + first, position - first, context[
                    first : last + length
                ]


def deduplicate_contexts(
    suffixes: Iterable[Suffix], prefix_len: int
) -> Iterator[tuple]:
    """Yield ``row, start, end, offset, prefix_hash, context``, deduplicating recently seen contexts.

    All occurrences of a duplicated context are known repeats and are emitted as spans with the other fields null.
    """
    first_seen: dict[bytes, Span | None] = {}
    pending_span = None
    for row, start, offset, context in suffixes:
        end = start + len(context)
        if context not in first_seen:
            if len(first_seen) == _CONTEXT_CACHE_SIZE:
                first_seen.clear()
            first_seen[context] = row, start, end
            yield row, start, end, offset, xxhash.xxh3_64_intdigest(
                context[offset : offset + prefix_len]
            ) >> 1, context
            continue
        if first_span := first_seen[context]:
            first_seen[context] = None
            yield *first_span, None, None, None
        if (
            pending_span
            and pending_span[0] == row
            and start <= pending_span[2]
            and pending_span[1] <= end
        ):
            start = min(start, pending_span[1])
            end = max(end, pending_span[2])
        elif pending_span:
            yield *pending_span, None, None, None
        pending_span = row, start, end
    if pending_span:
        yield *pending_span, None, None, None


def multikey_quicksort(
    strings: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of the strings, zero-padded to ``width``.

    Implements Bentley and Sedgewick (1997), comparing 64-bit words instead of characters. Each pass partitions all
    unsorted ranges three ways around their pivots; the partition equal to the pivot advances to the next word.
    """
    depth_limit = -(-width // WORD_BYTES)
    padded = b"".join(
        string.ljust(depth_limit * WORD_BYTES, b"\0") for string in strings
    )
    words = (
        np.frombuffer(padded, ">u8")
        .astype(np.uint64)
        .reshape(len(strings), depth_limit)
    )
    order = np.arange(len(strings))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(strings)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < depth_limit)).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = (
            np.arange(len(range_ids)) + (starts - np.cumsum(sizes) + sizes)[range_ids]
        )
        keys = words[order[positions], depths[range_ids]]
        pivots = words[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = order[positions[np.argsort(partition_ids)]]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()

    sorted_bytes = np.frombuffer(padded, np.uint8).reshape(
        len(strings), depth_limit * WORD_BYTES
    )[order, :width]
    mismatches = np.ones((len(strings), width + 1), bool)
    np.not_equal(sorted_bytes[1:], sorted_bytes[:-1], out=mismatches[1:, :width])
    return order, mismatches.argmax(axis=1)


def find_repeated_windows(
    contexts: list[bytes], offsets: np.ndarray, length: int
) -> Iterator[tuple[int, int, int]]:
    """For each suffix in a bucket that has repeated windows, return its index and the span of context they cover.

    Two windows that start d bytes before their suffixes are equal if the suffixes share ``length - d`` bytes and the
    reversed preceding texts share d bytes. Each condition holds within a contiguous range of the respective sort order.
    """
    min_distance = offsets - (np.array(list(map(len, contexts))) - length)
    fwd_order, fwd_lcp = multikey_quicksort(
        [text[pos:] for text, pos in zip(contexts, offsets)], length
    )
    rev_order, rev_lcp = multikey_quicksort(
        [text[:pos][::-1] for text, pos in zip(contexts, offsets)], offsets.max()
    )
    rev_ranks = np.argsort(rev_order)[fwd_order]
    offsets, min_distance = offsets[fwd_order], min_distance[fwd_order]
    # A window can repeat only if its suffix has a long enough LCP with a neighbour in both sort orders.
    min_distance = np.maximum(min_distance, length - _max_neighbour_lcp(fwd_lcp))
    max_distance = np.minimum(offsets, _max_neighbour_lcp(rev_lcp)[rev_ranks])

    lower = np.full(len(contexts), length)
    upper = np.full(len(contexts), -1)
    for distance in range(min_distance.min(), max_distance.max() + 1):
        candidates = np.flatnonzero(
            (min_distance <= distance) & (distance <= max_distance)
        )
        fwd_range = np.cumsum(fwd_lcp < length - distance)[candidates]
        rev_range = np.cumsum(rev_lcp < distance)[rev_ranks[candidates]]
        _, window_ids, counts = np.unique(
            fwd_range << 32 | rev_range, return_inverse=True, return_counts=True
        )
        repeated = candidates[counts[window_ids] > 1]
        lower[repeated], upper[repeated] = (
            np.minimum(lower[repeated], distance),
            distance,
        )
    found = upper >= 0
    return zip(
        fwd_order[found].tolist(),
        (offsets - upper)[found].tolist(),
        (offsets - lower + length)[found].tolist(),
    )


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.append(lcp[1:], 0))
