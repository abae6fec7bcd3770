import random
import re
from itertools import combinations, pairwise

import pytest

from cinelake.llm import queries
from cinelake.llm.license_templates import TEMPLATES, Template
from cinelake.llm.licenses import (
    DICE_PERCENT,
    TemplateMatcher,
    normalized_words,
    scan_licenses,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    read_source_texts,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows

MATCHER = TemplateMatcher(TEMPLATES, DICE_PERCENT)


def find_declared_licenses(text):
    return [name for name, *_ in MATCHER.statements(text.encode())]


def test_detects_every_template_embedded_in_text():
    for template in TEMPLATES:
        assert find_declared_licenses(
            f"Some words.\n# {template.text.upper().replace(' ', '  ')}.\nMore."
        ) == [template.license]


def test_matches_reworded_licenses_but_ignores_mentions():
    (mit_text,) = (
        template.text
        for template in TEMPLATES
        if template.text.startswith("Permission is hereby")
    )
    assert find_declared_licenses(
        mit_text.replace("any person", "anybody").replace("sublicense", "sub-licence")
    ) == ["MIT"]
    assert (
        find_declared_licenses(
            "This work is licensed under the Example License. The MIT license is short."
        )
        == []
    )
    assert (
        find_declared_licenses(
            "This work is licensed under the GNU General Public License, version 9."
        )
        == []
    )
    assert find_declared_licenses(
        "Licensed under CC BY-NC 4.0; released under the MIT Licence"
    ) == ["CC-BY-NC-4.0", "MIT"]


def test_size_bounds_prune_candidate_templates():
    assert MATCHER.candidates(normalized_words(b"of the and to the in the")) == []
    assert (
        0
        < len(MATCHER.candidates(normalized_words(b"Released under the MIT License")))
        < len(TEMPLATES) / 20
    )


def test_pruning_has_no_false_negatives():
    rng = random.Random(24)
    for _ in range(300):
        template, words = rng.choices("abcdef", k=rng.randint(3, 9)), rng.choices(
            "abcdef", k=rng.randrange(12)
        )
        words[3:3] = [word for word in template if rng.random() < 0.85]
        template_bigrams = set(pairwise(template))
        passage_bigrams = (
            set(pairwise(words[a : b + 1]))
            for a, b in combinations(range(len(words)), 2)
        )
        dice_scores = [
            2 * len(template_bigrams & bigrams) / (len(template_bigrams) + len(bigrams))
            for bigrams in passage_bigrams
        ]
        statements = TemplateMatcher(
            [Template("x", " ".join(template))], 70
        ).statements(" ".join(words).encode())
        assert bool(statements) == (max(dice_scores, default=0) >= 0.7)
        for _, dice_score, start, end in statements:
            bigrams = set(pairwise(" ".join(words)[start:end].split()))
            assert dice_score == pytest.approx(
                2
                * len(template_bigrams & bigrams)
                / (len(template_bigrams) + len(bigrams))
            )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_prose(random.Random(25), 100_000)
    mixed_license_text = "😀 License: MIT. All rights reserved."
    input_rows = [
        (None, None),
        (1, mixed_license_text),
        (1, mixed_license_text),
        (2, ""),
        (3, f"{long_text} SPDX-License-Identifier: GPL-2.0"),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(input_rows, DOCUMENT_SCHEMA), "licenses", "license"
    )
    scanned_df = scan_licenses(docs_df)
    duplicate_rows = [
        (1, "proprietary", [("MIT", 1, 2, 14), ("Proprietary", 1, 16, 35)])
    ] * 2
    gpl_row = (3, "copyleft", [("GPL-2.0", 1, len(long_text) + 1, len(long_text) + 33)])
    assert collect_sorted_rows(
        scanned_df, "doc_id", "license_category", "licenses"
    ) == [(None, None, []), *duplicate_rows, (2, None, []), gpl_row]
    assert_columns_preserved(scanned_df, "license")
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_license_counts_match_license_lines_in_source_documents(spark, data_dir):
    license_pattern = re.compile("(?im)^.*(?:licen[cs]e|rights reserved)")
    lines_by_doc = {
        doc_id: license_pattern.findall(text)
        for doc_id, text in read_source_texts(data_dir).items()
    }
    actual = collect_sorted_rows(
        queries.license_statements(spark, data_dir), "doc_id", "n_licenses"
    )
    assert actual == sorted(
        (doc_id, len(lines)) for doc_id, lines in lines_by_doc.items()
    )
