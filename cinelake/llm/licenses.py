"""Detect licence statements anywhere in a text by matching templates on the Dice coefficient of word bigrams.

The Dice coefficient of two sets is twice their intersection size over the sum of their sizes. To reach threshold t
against a template of n bigrams, a passage must have between n t / (2 - t) and n (2 - t) / t bigrams and share at least
the lower bound. These bounds prune nearly all templates for a text, and nearly all passages for the remaining ones.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.license_templates import (
    CATEGORIES,
    LICENSE_CATEGORIES,
    TEMPLATES,
    Template,
)
from cinelake.llm.workers import to_utf8_bytes, map_text_batches, cache_per_worker
from cinelake.operators.grouping import with_column_evaluated_once
from cinelake.workspace import repartition_small_input

DICE_PERCENT = 85
MAX_TEMPLATE_CHARS = 16 << 20

_STATEMENTS_SCHEMA = "array<struct<license string, dice double, start long, end long>>"
_WORD = re.compile("[A-Za-z0-9]+")
_NORMALIZATION_TABLE = bytes(
    ord(chr(code).lower()) if _WORD.match(chr(code)) else ord(" ")
    for code in range(256)
)


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    categories: Mapping[str, str] = LICENSE_CATEGORIES,
    dice_percent: int = DICE_PERCENT,
) -> DataFrame:
    """Add ``licenses`` (the ``license, dice, start, end`` of each match, in text order) and ``license_category``.

    Words are lowercased runs of ASCII letters and digits, with "licence" normalized to "license". When passages
    overlap, the one with the highest score (shared minus differing bigrams) is reported. Offsets are in code points,
    end-exclusive. The category is the most restrictive one found, or null if the text is null or has no match.
    Rows are scanned independently, so ids may be null or duplicated. The templates are broadcast.
    """
    if (
        not 0 < dice_percent <= 100
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"dice_percent must be from 1 to 100, and templates within {MAX_TEMPLATE_CHARS} characters"
        )
    get_matcher = cache_per_worker(
        docs.sparkSession, TemplateMatcher, list(map(tuple, templates)), dice_percent
    )
    statements = map_text_batches(
        text_col,
        lambda texts: list(map(get_matcher().statements, to_utf8_bytes(texts))),
        _STATEMENTS_SCHEMA,
    )

    def match_category(category: str) -> Column:
        license_ids = F.lit(
            [
                name
                for name, license_category in categories.items()
                if license_category == category
            ]
        ).cast("array<string>")
        return F.when(F.arrays_overlap("licenses.license", license_ids), category)

    scanned = with_column_evaluated_once(
        repartition_small_input(docs), "licenses", statements
    )
    return scanned.withColumn(
        "license_category", F.coalesce(*map(match_category, reversed(CATEGORIES)))
    )


def normalized_words(text: bytes) -> list[bytes]:
    """Split text into lowercase ASCII alphanumeric words, normalizing "licence" to "license"."""
    return text.translate(_NORMALIZATION_TABLE).replace(b"licenc", b"licens").split()


class _Passage(NamedTuple):
    merit: int
    dice: float
    first_word: int
    last_word: int
    license: str


class TemplateMatcher:
    """Match licence templates using an inverted index of their bigrams."""

    def __init__(self, templates: Sequence[tuple[str, str, str]], dice_percent: int):
        self._percent = dice_percent
        self._licenses = [name for name, _, _ in templates]
        self._bigrams = [
            set(pairwise(normalized_words(text.encode()))) for _, text, _ in templates
        ]
        self._marks = [
            b" ".join([b"", *normalized_words(phrase.encode()), b""])
            for _, _, phrase in templates
        ]
        self._fewest = [
            -(-len(bigrams) * dice_percent // (200 - dice_percent))
            for bigrams in self._bigrams
        ]
        self._holders = defaultdict(list)
        for template_id, bigrams in enumerate(self._bigrams):
            for bigram in bigrams:
                self._holders[bigram].append(template_id)
        self._known = frozenset(self._holders)

    def candidates(self, words: list[bytes]) -> list[int]:
        """Return the indices of templates that share enough bigrams with the text to possibly match."""
        overlaps = Counter(
            template_id
            for bigram in self._known.intersection(pairwise(words))
            for template_id in self._holders[bigram]
        )
        return [
            template_id
            for template_id, count in overlaps.items()
            if count >= self._fewest[template_id]
        ]

    def statements(self, text: bytes) -> list[tuple[str, float, int, int]]:
        """Return the highest-scoring non-overlapping matches as ``(license, dice, start, end)``, in text order."""
        words = normalized_words(text)
        if not (candidates := self.candidates(words)):
            return []
        bigrams, last_seen = list(pairwise(words)), {}
        prev_occurrence = np.empty(len(bigrams), int)
        for index, bigram in enumerate(bigrams):
            prev_occurrence[index], last_seen[bigram] = last_seen.get(bigram, -1), index
        known_bigrams = [
            (index, bigram)
            for index, bigram in enumerate(bigrams)
            if bigram in self._known
        ]
        passages = [
            passage
            for template_id in candidates
            for passage in self._passages(
                template_id, words, known_bigrams, prev_occurrence
            )
        ]

        word_spans = [word.span() for word in _WORD.finditer(text.decode())]
        is_covered = np.zeros(len(words), bool)
        matches = []
        for _, dice, first, last, name in sorted(
            passages, key=lambda passage: (-passage.merit, -passage.dice, *passage[2:])
        ):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                matches.append((name, dice, word_spans[first][0], word_spans[last][1]))
        return sorted(matches, key=lambda statement: statement[2])

    def _passages(
        self,
        template_id: int,
        words: list[bytes],
        known_bigrams: list,
        prev_occurrence: np.ndarray,
    ) -> Iterator[_Passage]:
        """For each bigram shared with the template, yield the most similar passage starting there, if it matches."""
        template = self._bigrams[template_id]
        max_bigrams = len(template) * (200 - self._percent) // self._percent
        hits = np.array(
            [index for index, bigram in known_bigrams if bigram in template]
        )
        is_hit = np.zeros(len(prev_occurrence), bool)
        is_hit[hits] = True
        hits_in_window = np.searchsorted(hits, hits + max_bigrams) - np.arange(
            len(hits)
        )
        for start in hits[hits_in_window >= self._fewest[template_id]].tolist():
            is_new = prev_occurrence[start : start + max_bigrams] < start
            totals = np.cumsum(is_new) + len(template)
            overlaps = np.cumsum(is_new & is_hit[start : start + max_bigrams])
            best_offset = int(np.argmax(overlaps / totals))
            total = int(totals[best_offset])
            overlap = int(overlaps[best_offset])
            last = start + best_offset + 1
            if 200 * overlap >= self._percent * total:
                if self._marks[template_id] in b" ".join(
                    [b"", *words[start : last + 1], b""]
                ):
                    yield _Passage(
                        3 * overlap - total,
                        2 * overlap / total,
                        start,
                        last,
                        self._licenses[template_id],
                    )
