"""Tokenize by looking pre-tokens up: first in a hash table of the frequent ones, then in a cache of the worker's own.

A pre-token is a run of white space with the word after it. The supported tokenizers never merge across its ends, so
a text's tokens are those of its pre-tokens in a row, and the library has to see each distinct one only once.
"""

import json
import os
import struct
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

ID_BYTES = 4

# A key is two 64-bit words: up to 15 bytes of a pre-token, and their number. Keys are exact, so nothing can collide.
_KEY_BYTES = 15
_HIGH_MASKS, _LOW_MASKS = np.array(
    [divmod(256 ** min(size, _KEY_BYTES) - 1, 2**64) for size in range(17)], "u8"
).T
_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 130
_PRETOKENS_PER_CALL = 256
# How byte-level tokenizers split a text before they merge.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PROBE_TEXT = (
    "It's  a\n\n test,\tof 12 345\u00a0 words \u2581 é\r\n  好 <s> .\n".encode()
)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Whether two bytes can be the end of a character that some tokenizer takes for white space."""
    table = np.zeros((256, 256), bool)
    for space in [*filter(str.isspace, map(chr, range(0x3001))), "\u180e", "\u2581"]:
        *before, last = space.encode()
        table[before[-1] if before else slice(None), last] = True
    return table


_ENDS_IN_WHITESPACE = _build_whitespace_suffix_table()


class Pretokens(NamedTuple):
    """Pre-token ``i`` is ``data[bounds[i]:bounds[i + 1]]``; text ``j`` has ``firsts[j]`` up to ``firsts[j + 1]``."""

    data: bytes
    bounds: np.ndarray
    firsts: np.ndarray


def cut(texts: list[bytes]) -> Pretokens:
    """Cut before each space or line feed that does not follow white space."""
    data = b"".join([*texts, bytes(_KEY_BYTES + 1)])
    codes = np.frombuffer(data, np.uint8)
    edges = np.cumsum([0, *map(len, texts)])
    is_bound = (codes == ord(" ")) | (codes == ord("\n"))
    spaces = np.flatnonzero(is_bound)
    is_bound[spaces[_ENDS_IN_WHITESPACE[codes[spaces - 2], codes[spaces - 1]]]] = False
    is_bound[edges] = True
    bounds = np.flatnonzero(is_bound)
    return Pretokens(data, bounds, np.searchsorted(bounds, edges))


def read_tokenizer(name: str, folder: str | None = None) -> tuple[str, bytes]:
    """The suffix and content of a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    A relative name is looked for in ``folder``, by default ``TOKENIZER_DIR``. A tokenizer that gives other tokens
    for a trial text than for its pre-tokens is refused.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), name)
    tokenizer = path.suffix, path.read_bytes()
    library, (data, bounds, _) = TokenizerBackend(*tokenizer), cut([_PROBE_TEXT])
    first, *others = (data[start:end] for start, end in pairwise(bounds))
    if [
        b"".join(library.encode([first]) + library.encode_inside(others))
    ] != library.encode([_PROBE_TEXT]):
        raise ValueError(f"{path} has tokens that reach across words")
    return tokenizer


class TokenizerBackend:
    """A tokenizer's own encoder. Ids come as little-endian 32-bit numbers, without any added special tokens."""

    def __init__(self, suffix: str, content: bytes):
        self._token_sizes, self._by_rank = None, None
        if suffix == ".model":
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self._ids: Callable[[list[str]], list[list[int]]] = (
                lambda texts: model.encode(texts, num_threads=1)
            )
        elif suffix == ".json":
            # A task has one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            model = tokenizers.Tokenizer.from_buffer(content)
            model.no_truncation()
            model.no_padding()
            self._ids = lambda texts: [
                each.ids
                for each in model.encode_batch_fast(texts, add_special_tokens=False)
            ]
            if model.normalizer is None and isinstance(
                model.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel
            ):
                self._token_sizes = np.array(
                    [len(model.id_to_token(n)) for n in range(model.get_vocab_size())]
                )
                self._by_rank = _build_fast_bpe_encoder(model, json.loads(content))
        else:
            raise ValueError(
                f"a tokenizer file ends in .json or .model, not in {suffix!r}"
            )
        self._lead_bytes = len(self.encode([b"a"])[0])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of texts, or of pre-tokens that begin one."""
        return [
            struct.pack(f"<{len(ids)}I", *ids)
            for ids in self._ids([text.decode() for text in texts])
        ]

    def encode_inside(self, pretokens: list[bytes]) -> list[bytes]:
        """The ids of later pre-tokens. A word before each takes up whatever the tokenizer does to a text's start."""
        encoded = []
        for start in range(0, len(pretokens), _PRETOKENS_PER_CALL):
            group = pretokens[start : start + _PRETOKENS_PER_CALL]
            encoded += self._encode_joined(group) or [
                ids[self._lead_bytes :]
                for ids in self.encode([b"a" + pretoken for pretoken in group])
            ]
        return encoded

    def _encode_joined(self, pretokens: list[bytes]) -> list[bytes] | None:
        """Where tokens stand for known numbers of bytes, one text is twice as fast as many, and can be cut apart."""
        if self._token_sizes is None:
            return None
        joined = b"".join(pretokens)
        ids = np.array(
            self._by_rank and self._by_rank(joined) or self._ids([joined.decode()])[0],
            "<u4",
        )
        bounds = cut([joined]).bounds
        ends = np.cumsum(self._token_sizes[ids])
        if len(bounds) <= len(pretokens) or ends[-1] != len(joined):
            return None
        packed = ids.tobytes()
        cuts = np.searchsorted(ends, bounds, "right") * ID_BYTES
        return [packed[start:end] for start, end in pairwise(cuts.tolist())]


def most_frequent_pretokens(texts: list[bytes], count: int) -> list[bytes]:
    """The commonest pre-tokens that occur more than once and fit into a key."""
    data, bounds, _ = cut(texts)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    values, counts = (
        pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        .value_counts()
        .flatten()
    )
    wanted = pc.and_(
        pc.greater(counts, 1), pc.less_equal(pc.binary_length(values), _KEY_BYTES)
    )
    return (
        values.filter(wanted)
        .take(pc.array_sort_indices(counts.filter(wanted), "descending")[:count])
        .to_pylist()
    )


def build_hash_table(pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """An open-addressing table, at most a quarter full: its slots with entry numbers or -1, and the entries' keys."""
    keys = _keys(
        b"".join([*pretokens, bytes(_KEY_BYTES + 1)]),
        np.cumsum([0, *map(len, pretokens), 0]),
    )
    slots = np.full(4 << len(pretokens).bit_length(), -1, np.int32)
    for entry, slot in enumerate(_hash_to_slots(keys[:, :-1], len(slots)).tolist()):
        while slots[slot] >= 0:
            slot = (slot + 1) % len(slots)
        slots[slot] = entry
    return slots, keys


class TwoTierLookup:
    """A worker's tokenizer. Each entry of the table has its number of tokens as value, or its ids."""

    def __init__(
        self,
        tokenizer: tuple[str, bytes],
        slots: np.ndarray,
        keys: np.ndarray,
        values: pa.Array,
    ):
        self._library = TokenizerBackend(*tokenizer)
        self._slots = slots
        self._keys = keys
        self._values = values
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Each text's number of tokens, from a table of lengths."""
        entries, missed, firsts = self._look_up(texts)
        lengths = np.append(
            self._values, np.array([len(ids) // ID_BYTES for ids in missed], np.int32)
        )
        return np.diff(
            np.append(0, np.cumsum(lengths[entries], dtype=np.int64))[firsts]
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids, from a table of ids."""
        entries, missed, firsts = self._look_up(texts)
        ids = pa.concat_arrays([self._values, pa.array(missed, pa.binary())]).take(
            entries
        )
        return pc.binary_join(pa.ListArray.from_arrays(firsts, ids), b"").to_pylist()

    def _look_up(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """Each pre-token's entry, where misses are numbered on from the table's end, and the ids of those misses."""
        data, bounds, firsts = cut(texts)
        entries = self._probe(_keys(data, bounds))
        leading = np.unique(firsts)[:-1]
        entries[leading] = 0
        others = np.flatnonzero(entries < 0)

        def pretokens(numbers: np.ndarray) -> list[bytes]:
            return [
                data[start:end]
                for start, end in zip(
                    bounds[numbers].tolist(), bounds[numbers + 1].tolist()
                )
            ]

        missed = self._library.encode(pretokens(leading)) + self._through_cache(
            pretokens(others)
        )
        entries[np.append(leading, others)] = len(self._values) + np.arange(len(missed))
        return entries, missed, firsts

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        slots = _hash_to_slots(keys, len(self._slots))
        entries = np.empty(len(slots), np.int32)
        waiting = np.arange(len(slots))
        low, high = keys
        while waiting.size:
            entries[waiting] = found = self._slots[slots]
            taken = np.flatnonzero(
                (found >= 0)
                & ((self._keys[0][found] != low) | (self._keys[1][found] != high))
            )
            waiting = waiting[taken]
            low = low[taken]
            high = high[taken]
            slots = (slots[taken] + 1) % len(self._slots)
        return entries

    def _through_cache(self, pretokens: list[bytes]) -> list[bytes]:
        if self._cached_bytes > _CACHE_BYTES:
            self._cache.clear()
            self._cached_bytes = 0
        # Like goes with like, so that one rare character does not send a whole group the slow way.
        unknown = sorted(set(pretokens).difference(self._cache), key=bytes.isascii)
        encoded = self._library.encode_inside(unknown)
        self._cache.update(zip(unknown, encoded))
        self._cached_bytes += sum(
            map(len, unknown + encoded)
        ) + _CACHE_ENTRY_BYTES * len(unknown)
        return list(map(self._cache.get, pretokens))


def _build_fast_bpe_encoder(
    model: tokenizers.Tokenizer, spec: dict
) -> Callable[[bytes], list[int] | None] | None:
    """For a plain byte-level BPE, an encoder that gives the same ids three times as fast, or passes.

    Joining the neighbours that make the token of least rank is the same as applying the merges in order, provided that
    every token encodes to itself. Added tokens are left to the library, and so are characters from U+0800 on, which
    the two might class by different versions of Unicode.
    """
    splitter, bpe = model.pre_tokenizer, spec["model"]
    if (
        not splitter.use_regex
        or splitter.add_prefix_space
        or "merges" not in bpe
        or bpe.get("dropout")
    ):
        return None
    # Visible Latin-1 characters stand for their own bytes, and those from U+0100 on for the remaining bytes.
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    to_bytes = dict(
        enumerate((code for code in range(256) if chr(code) not in alphabet), 256)
    )
    tokens = [*alphabet, *("".join(merge).replace(" ", "") for merge in bpe["merges"])]
    ids = list(map(bpe["vocab"].get, tokens))
    alone = [[part.id for part in model.model.tokenize(token)] for token in tokens]
    if alone != [[number] for number in ids] or ids[256:] != sorted(set(ids[256:])):
        return None
    ranks = {
        token.translate(to_bytes).encode("latin-1"): number
        for token, number in zip(tokens, ids)
    }
    encoding = tiktoken.Encoding(
        "merges", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
    added = [token["content"].encode() for token in spec["added_tokens"]]

    def encode(text: bytes) -> list[int] | None:
        is_plain = np.frombuffer(text, np.uint8).max() < 0xE0 and not any(
            token in text for token in added
        )
        return encoding.encode_ordinary(text.decode()) if is_plain else None

    return encode


def _keys(data: bytes, bounds: np.ndarray) -> np.ndarray:
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts = bounds[:-1]
    sizes = np.minimum(np.diff(bounds), _KEY_BYTES + 1)
    high = words[starts + 8] & _HIGH_MASKS[sizes] | sizes.astype(np.uint64) << 56
    return np.stack([words[starts] & _LOW_MASKS[sizes], high])


def _hash_to_slots(keys: np.ndarray, size: int) -> np.ndarray:
    mixed = keys[0] * 0x9E3779B97F4A7C15 + keys[1]
    return (
        (mixed ^ mixed >> 32) * 0xBF58476D1CE4E5B9 >> 65 - size.bit_length()
    ).astype(np.int64)
