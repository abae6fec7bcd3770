"""The low-quality and corrupted texts in these tests are synthetic."""

import random
import re
from collections import Counter

from cinelake.llm import queries, queries_sql
from cinelake.llm.quality import (
    BASE_POLICY,
    PROSE_POLICY,
    RULES,
    apply_policy,
    compute_quality_metrics,
    compute_rule_ablations,
    rule_mask,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    make_documents_df,
    generate_prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    to_pandas,
    get_physical_plan,
    collect_sorted_rows,
    sql_to_pandas,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\n",
        "a " * 8,
        "a " * 9,
        "😀\u00a0é\x0bx\x0c\x1f",
        "a\r\na\r\na\n \n \n<#>",
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "a\t"], k=rng.randrange(70)))
        for _ in range(150)
    ]
    texts += [generate_prose(rng, 60_000) + " again" * 30_000]
    metrics_df = compute_quality_metrics(make_documents_df(spark, texts))
    assert collect_sorted_rows(metrics_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_sets_its_own_bit_and_policies_differ(spark, tmp_path):
    rng = random.Random(2)
    cases = {
        "too_short": generate_prose(rng, 19),
        "repeated_passages": f"{generate_prose(rng, 10)} " * 3,
        "symbols": generate_prose(rng, 30).replace(" ", "# "),
        "shouting": generate_prose(rng, 30).upper(),
        "few_letters": " ".join(map(str, range(100, 130))),
        "odd_word_length": " ".join(
            word * 6 for word in generate_prose(rng, 30).split()
        ),
        "repeated_lines": "".join(
            f"{generate_prose(rng, 9)}\nchorus\n" for _ in range(6)
        ),
        "bullet_list": "".join(f" • {generate_prose(rng, 9)}\n" for _ in range(6)),
        "teasers": "".join(f"{generate_prose(rng, 9)}...\r\n" for _ in range(6)),
        "broken_encoding": generate_prose(rng, 30).replace("é", "\ufffd"),
        "stutter": " ".join(
            f"{word} {word}" for word in generate_prose(rng, 30).split()
        ),
    }
    texts = [
        *cases.values(),
        generate_prose(rng, 20),
        "".join(f"- {generate_prose(rng, 9)}…\n" for _ in range(6)),
    ]
    metrics_df = compute_quality_metrics(make_documents_df(spark, texts))
    expected_masks = [*map(rule_mask, cases), 0, rule_mask("bullet_list", "teasers")]
    assert list(cases) == list(RULES) and collect_sorted_rows(
        metrics_df, "doc_id", "failed_rules"
    ) == list(enumerate(expected_masks))
    assert collect_sorted_rows(
        apply_policy(metrics_df, BASE_POLICY).where("NOT kept"),
        "doc_id",
        "policy_version",
    ) == [(0, 1), (1, 1)]
    assert collect_sorted_rows(apply_policy(metrics_df).where("kept"), "doc_id") == [
        (6,),
        (7,),
        (8,),
        (11,),
    ]

    make_documents_df(spark, [*texts, None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(
        queries.quality_verdicts(spark, str(tmp_path)),
        tmp_path,
        queries_sql.QUALITY_VERDICTS,
    )


def test_ablations_match_reapplying_policy_without_each_rule(spark):
    rng = random.Random(3)
    failures = [{rule for rule in RULES if rng.random() < 0.15} for _ in range(300)]
    metrics_df = spark.createDataFrame(
        [(rule_mask(*failed_rules), 7) for failed_rules in failures],
        "failed_rules long, n_words long",
    )

    def passes_policy(failed_rules):
        return (
            failed_rules.isdisjoint(PROSE_POLICY.hard)
            and len(failed_rules.intersection(PROSE_POLICY.soft)) <= 1
        )

    expected = []
    for rule in RULES:
        rule_failures = [
            failed_rules for failed_rules in failures if rule in failed_rules
        ]
        num_recovered = sum(
            passes_policy(failed_rules - {rule}) - passes_policy(failed_rules)
            for failed_rules in rule_failures
        )
        counts = (
            sum(map(passes_policy, failures)),
            len(rule_failures),
            num_recovered,
            7 * num_recovered,
            sum(map(passes_policy, rule_failures)),
        )
        expected.append(
            (2, rule, *counts, rule_mask(*set.intersection(*rule_failures)))
        )
    assert collect_sorted_rows(
        compute_rule_ablations(metrics_df, [PROSE_POLICY])
    ) == sorted(expected)
    assert compute_rule_ablations(metrics_df.limit(0)).isEmpty()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    input_rows = [(None, None), (1, "two words"), (1, "two words")]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(input_rows, DOCUMENT_SCHEMA), "n_words", "kept", "words"
    )
    verdicts_df = apply_policy(compute_quality_metrics(docs_df))
    assert collect_sorted_rows(
        verdicts_df, "doc_id", "n_words", "failed_rules", "kept"
    ) == [(None, 0, 1, False), *[(1, 2, 1, False)] * 2]
    assert_columns_preserved(verdicts_df, "words")
    assert compute_quality_metrics(docs_df.limit(0)).isEmpty()


def test_verdicts_match_sql_and_labels_without_python_udfs(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert not re.search(
        "Python|Arrow|hashpartitioning", get_physical_plan(verdicts_df)
    )
    assert_matches_sql(verdicts_df, data_dir, queries_sql.QUALITY_VERDICTS)
    labeled_pdf = to_pandas(verdicts_df).merge(sql_to_pandas(data_dir, "FROM labels"))
    assert (
        labeled_pdf[(labeled_pdf.quality == 1) & ~labeled_pdf.base_failed].kept.mean()
        > 0.99
    )
    assert labeled_pdf[labeled_pdf.quality == 0].kept.mean() < 0.05
