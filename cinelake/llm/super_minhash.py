"""Word shingle sets and their SuperMinHash signatures (Ertl, 2017).

Text is split into words on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer words than the
shingle width produces a single shingle containing all its words.
"""

import math

import numpy as np
import xxhash

_MAX_SLOTS = 256
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def extract_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct word shingles of a text."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, deduplicated 64-bit hashes of a text's shingles."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    hashes = word_hashes[: max(len(word_hashes) - width, 0) + 1]
    for shift in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER + word_hashes[
            shift : shift + len(hashes)
        ]
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def choose_band_shape(similarity: float, max_miss_rate: float) -> tuple[int, int]:
    """Return the most selective LSH ``(bands, slots per band)`` with a false negative rate within ``max_miss_rate``."""
    for slots in range(16, 0, -1):
        bands = (
            math.ceil(math.log(max_miss_rate) / math.log1p(-(similarity**slots)))
            if similarity < 1
            else 1
        )
        if bands * slots <= _MAX_SLOTS:
            return bands, slots
    raise ValueError(
        f"{_MAX_SLOTS} slots cannot find a similarity of {similarity} that surely"
    )


def compute_signatures(hash_sets: list[np.ndarray], slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature, one row of ``slots`` values, for each set of hashes.

    Each element generates its own permutation of the slots and draws a value between j and j + 1 for the slot of rank
    j. Each slot keeps its minimum. One element is unlikely to supply the minimum for many slots, so estimates have
    lower variance than with independent hashes. Processing of a set stops once all its slots are filled, which for a
    large set happens after rank 0.
    """
    unfilled = np.iinfo(np.uint64).max
    signatures = np.full((len(hash_sets), slots), unfilled)
    elements = np.concatenate([np.zeros(0, np.uint64), *hash_sets])
    set_ids = np.repeat(np.arange(len(hash_sets)), list(map(len, hash_sets)))
    is_incomplete = np.ones(len(hash_sets), bool)
    perms = None
    offsets = None
    for rank in range(slots):
        draws = _splitmix64_finalize(
            elements + np.uint64(_HASH_MULTIPLIER * (rank + 1) % 2**64)
        )
        slot_ids = swap_indices = rank + ((draws >> 32) * (slots - rank) >> 32).view(
            np.int64
        )
        if rank:
            # One Fisher-Yates step. Position `rank` is never read again, so only half of the swap is needed.
            slot_ids = perms.take(offsets + swap_indices)
            perms[offsets + swap_indices] = perms.take(offsets + rank)
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * slots + slot_ids,
            draws & 0xFFFFFFFF | rank << 32,
        )
        is_incomplete[is_incomplete] = (signatures[is_incomplete] == unfilled).any(
            axis=1
        )
        active = np.flatnonzero(is_incomplete[set_ids])
        if not active.size:
            break
        if not rank:
            perms = np.tile(np.arange(slots, dtype=np.uint8), len(active))
            offsets = np.arange(len(active)) * slots
            perms[offsets + swap_indices[active]] = 0
        elif len(active) < len(elements):
            offsets = offsets[active]
        if len(active) < len(elements):
            elements = elements[active]
            set_ids = set_ids[active]
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band of each signature to a 64-bit LSH bucket key."""
    keys = np.arange(bands, dtype=np.uint64)
    for start in range(0, signatures.shape[1], bands):
        keys = _splitmix64_finalize(
            keys * _HASH_MULTIPLIER + signatures[:, start : start + bands]
        )
    return keys.view(np.int64)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
