"""Multi-pattern approximate string matching with a per-pattern edit budget and no false negatives.

A pattern with a budget of k errors is split into k + 1 pieces, so by the pigeonhole principle any occurrence contains
one piece unchanged. Likewise, some group of g adjacent pieces has fewer than g errors (Navarro and Baeza-Yates, 1999).
Groups fit in a machine word, so piece hits are filtered against their group in a vectorized step, and few need full
verification.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cinelake.llm.workers import batch_by_size

_SPACE = ord(" ")
_WORD_BITS = 64
_PIECES_PER_GROUP = 3
_GRAM_BYTES = 8
_FILTER_BITS = 22
_HIT_BATCH_SIZE = 16384
_PIECE_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("pattern", "start", "size", "group", "lead", "span", "errors")
    ]
)


class Match(NamedTuple):
    """A pattern's closest occurrence in a text, spanning the code point offsets ``[start, end)``."""

    pattern: int
    distance: int
    start: int
    end: int


def myers_distances(match_masks: Iterable, last_bit, all_ones) -> Iterator:
    """Yield, per text character, the pattern's minimum edit distance to any substring ending there (Myers, 1999).

    ``match_masks`` holds, per text character, a bitmask of the pattern positions equal to it. Pass Python integers
    for one pattern of any length, or arrays of 64-bit words for many short patterns.
    """
    v_pos = all_ones
    v_neg = all_ones ^ all_ones
    distance = last_bit + 1
    for match_mask in match_masks:
        vertical = match_mask | v_neg
        horizontal = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask
        h_pos = v_neg | ~(horizontal | v_pos)
        h_neg = v_pos & horizontal
        distance = distance + (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(vertical | h_pos)) & all_ones
        v_neg = h_pos & vertical
        yield distance


class PatternIndex:
    """An index of patterns for approximate matching.

    Patterns and texts are lowercased before comparison, and each run of non-alphanumeric characters becomes one space.
    """

    def __init__(self, patterns: list[str], error_percent: int, min_chars: int):
        self._folding = np.zeros(sys.maxunicode + 1, np.uint32)
        self._patterns = [
            _from_code_points(self._fold(pattern)[0]).strip() for pattern in patterns
        ]
        self._budgets = [
            len(pattern) * error_percent // 100 for pattern in self._patterns
        ]
        self._symbols = _to_code_points("".join(self._patterns))
        self._starts = np.cumsum([0, *map(len, self._patterns)])

        pieces, groups = [], []
        for pattern_id, pattern in enumerate(self._patterns):
            if len(pattern) >= max(min_chars, 1):
                for bounds in _piece_bounds_by_group(
                    self._starts[pattern_id],
                    len(pattern),
                    self._budgets[pattern_id] + 1,
                ):
                    start, span, max_errors = (
                        bounds[0],
                        min(bounds[-1] - bounds[0], _WORD_BITS),
                        len(bounds) - 2,
                    )
                    pieces += [
                        (pattern_id, a, b - a, len(groups), a - start, span, max_errors)
                        for a, b in pairwise(bounds)
                    ]
                    groups.append(self._symbols[start : start + span])
        # The group filter buckets characters into 64 classes, which can lower a distance but never raise it.
        self._group_bits = np.zeros((len(groups), _WORD_BITS), np.uint64)
        for match_masks, symbols in zip(self._group_bits, groups):
            np.bitwise_or.at(
                match_masks,
                symbols % _WORD_BITS,
                1 << np.arange(len(symbols), dtype=np.uint64),
            )

        piece_table = np.array(pieces, _PIECE_DTYPE)
        ngrams = _pack_ngrams(self._symbols)
        ngram_sizes = np.minimum(piece_table["size"], _GRAM_BYTES)
        self._by_gram = []
        for size in np.unique(ngram_sizes).tolist():
            mask = np.uint64(256**size - 1)
            selected_pieces = piece_table[ngram_sizes == size]
            keys = ngrams[selected_pieces["start"]] & mask
            hash_filter = np.zeros(1 << _FILTER_BITS, bool)
            hash_filter[_filter_slots(keys)] = True
            self._by_gram.append(
                (mask, hash_filter, np.sort(keys), selected_pieces[np.argsort(keys)])
            )

    def search(self, texts: list[str]) -> list[list[Match]]:
        """Return, for each text, the closest match of every pattern that occurs within its edit budget."""
        normalized = [self._fold(text) for text in texts]
        symbols = np.concatenate(
            [np.zeros(0, np.uint32), *(code_points for code_points, _ in normalized)]
        )
        text_bounds = np.cumsum(
            [0, *(len(code_points) for code_points, _ in normalized)]
        )
        alignments = defaultdict(set)
        for positions, pieces in self._piece_hits(symbols):
            is_candidate = self._group_fits(symbols, positions, pieces)
            positions = positions[is_candidate]
            pieces = pieces[is_candidate]
            rows = np.searchsorted(text_bounds, positions, "right") - 1
            starts = (
                positions
                - text_bounds[rows]
                - (pieces["start"] - self._starts[pieces["pattern"]])
            )
            for row, pattern_id, start in zip(
                rows.tolist(), pieces["pattern"].tolist(), starts.tolist()
            ):
                alignments[row, pattern_id].add(start)

        matches: list[list[Match]] = [[] for _ in texts]
        for (row, pattern_id), starts in sorted(alignments.items()):
            code_points, source_offsets = normalized[row]
            if best_match := _find_closest_match(
                self._patterns[pattern_id],
                self._budgets[pattern_id],
                code_points,
                sorted(starts),
            ):
                distance, start, end = best_match
                matches[row].append(
                    Match(
                        pattern_id,
                        distance,
                        int(source_offsets[start]),
                        int(source_offsets[end - 1]) + 1,
                    )
                )
        return matches

    def _fold(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized code points and their offsets in the original text."""
        code_points = _to_code_points(text)
        normalized = self._folding.take(code_points)
        if not normalized.all():
            for code_point in np.unique(code_points[normalized == 0]).tolist():
                self._folding[code_point] = (
                    ord(chr(code_point).lower()[0])
                    if chr(code_point).isalnum()
                    else _SPACE
                )
            normalized = self._folding.take(code_points)
        keep_mask = normalized != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        source_offsets = np.flatnonzero(keep_mask)
        return normalized.take(source_offsets), source_offsets

    def _piece_hits(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all exact piece matches in bounded batches. Pieces are looked up by their prefix n-gram."""
        ngrams = _pack_ngrams(symbols)
        for mask, hash_filter, keys, piece_table in self._by_gram:
            starts = np.flatnonzero(hash_filter.take(_filter_slots(ngrams & mask)))
            low, high = (
                np.searchsorted(keys, ngrams[starts] & mask, side)
                for side in ("left", "right")
            )
            for batch in batch_by_size(high - low, _HIT_BATCH_SIZE):
                counts = high[batch] - low[batch]
                positions = np.repeat(starts[batch], counts)
                pieces = piece_table.take(
                    np.arange(len(positions))
                    + np.repeat(high[batch] - np.cumsum(counts), counts)
                )
                is_exact = positions + pieces["size"] <= len(symbols)
                pending, offset = np.flatnonzero(is_exact), 0
                while pending.size:
                    expected = self._symbols[pieces["start"][pending] + offset]
                    is_exact[pending] = symbols[positions[pending] + offset] == expected
                    offset += 1
                    pending = pending[
                        is_exact[pending] & (offset < pieces["size"][pending])
                    ]
                yield positions[is_exact], pieces[is_exact]

    def _group_fits(
        self, symbols: np.ndarray, positions: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        starts = positions - pieces["lead"] - pieces["errors"]
        row_offsets = pieces["group"] * _WORD_BITS
        width = (pieces["span"] + 2 * pieces["errors"]).max(initial=0)
        char_classes = (
            symbols.take(starts + offset, mode="clip") & _WORD_BITS - 1
            for offset in range(width)
        )
        min_distances = pieces["span"].astype(np.uint64)
        match_masks = (
            self._group_bits.take(row_offsets + column) for column in char_classes
        )
        for distances in myers_distances(
            match_masks, min_distances - 1, ~np.zeros_like(min_distances)
        ):
            np.minimum(min_distances, distances, out=min_distances)
        return min_distances <= pieces["errors"]


def _piece_bounds_by_group(
    start: int, length: int, num_pieces: int
) -> Iterator[list[int]]:
    """Split a pattern into pieces and yield the piece boundaries of each group."""
    bounds = (start + np.arange(num_pieces + 1) * length // num_pieces).tolist()
    pieces_per_group = min(
        _PIECES_PER_GROUP, max(1, _WORD_BITS // -(-length // num_pieces))
    )
    num_groups = -(-num_pieces // pieces_per_group)
    return (
        bounds[i * num_pieces // num_groups : (i + 1) * num_pieces // num_groups + 1]
        for i in range(num_groups)
    )


def _find_closest_match(
    pattern: str, max_edits: int, code_points: np.ndarray, starts: list[int]
) -> tuple[int, int, int] | None:
    """Return ``(distance, start, end)`` of the first closest match starting within ``max_edits`` of a given start."""
    windows: list[list[int]] = []
    for start in starts:
        if not windows or start - max_edits > windows[-1][1]:
            windows.append([max(start - max_edits, 0), 0])
        windows[-1][1] = start + len(pattern) + max_edits
    best_match = None
    for low, high in windows:
        text = _from_code_points(code_points[low:high])
        if (offset := text.find(pattern)) >= 0:
            return 0, low + offset, low + offset + len(pattern)
        distance, end = _find_best_match_end(pattern, text)
        if distance <= (best_match[0] - 1 if best_match else max_edits):
            best_match = (
                distance,
                low + end - _find_best_match_end(pattern[::-1], text[:end][::-1])[1],
                low + end,
            )
    return best_match


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    char_masks: dict[str, int] = defaultdict(int)
    for i, character in enumerate(pattern):
        char_masks[character] |= 1 << i
    distances = myers_distances(
        map(char_masks.__getitem__, text), len(pattern) - 1, (1 << len(pattern)) - 1
    )
    return min(zip(distances, range(1, len(text) + 1)))


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.astype("<u4").tobytes().decode("utf-32-le")


def _pack_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Pack the low bytes of the eight symbols starting at each position into a 64-bit integer."""
    return np.ndarray(
        len(symbols),
        "<u8",
        symbols.astype(np.uint8).tobytes() + bytes(_GRAM_BYTES),
        strides=(1,),
    )


def _filter_slots(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams * 0x9E3779B97F4A7C15 >> _WORD_BITS - _FILTER_BITS).view(np.int64)
