"""All credentials in these tests are synthetic and grant no access."""

import hashlib
import random
import re

from cinelake.llm import queries
from cinelake.llm.credentials import find_credentials, redact_credentials
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    make_documents_df,
    read_source_texts,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

ACCESS = "AKIA" + "MADEUP00" * 2
BARE_KEY = "MadeUp0/" * 5
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASELINE_RULES = {
    "assign": (SECRET_ASSIGNMENT_PATTERN, 12),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def build_baseline_report(text):
    spans = sorted(
        (match.start(), rank, match.end(1), kind)
        for rank, (kind, (pattern, min_length)) in enumerate(BASELINE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    return (
        *(sum(span_kind == kind for *_, span_kind in spans) for kind in BASELINE_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def collect_findings(spark, texts):
    rows = find_credentials(make_documents_df(spark, texts)).collect()
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.credentials]
        for row in rows
    ]


def test_secret_spans_match_regex_baseline(spark, data_dir, tmp_path):
    rng = random.Random(4)
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "😀",
        "\n",
        " ",
        "AKIA",
        "0123456789",
        "abcdef01",
        "XYZ",
    ]
    texts = [
        None,
        "",
        "token=secret = abcdefghijklm",
        "0" * 16,
        f"😀 {'f' * 16}\n" * 20_000,
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)] + list(
        read_source_texts(data_dir).values()
    )
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.secret_spans(spark, str(tmp_path))
    assert collect_sorted_rows(report_df.drop("spans")) == [
        (doc_id, *build_baseline_report(text)) for doc_id, text in enumerate(texts)
    ]
    assert not re.search("Python|Arrow|hashpartitioning", get_physical_plan(report_df))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        "PassWd",
        "APIKEY",
        "to\u212aen",
        "İ",
        "=",
        ": '",
        "\0",
        "\r\n",
        "\ufeff",
        "\u2028",
        "𠮷",
        ACCESS,
        "ab" * 8,
    ]
    texts = [
        f'😀 token = "{"ab" * 8}" user=joe',
        *("".join(rng.choices(fragments, k=60)) for _ in range(300)),
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_sorted_rows(queries.secret_spans(spark, str(tmp_path)))
    assert rows[0][-1] == "assign:2:27,hex:11:27,account:34:37"
    assert [row[:-1] for row in rows] == [
        (doc_id, *build_baseline_report(text)) for doc_id, text in enumerate(texts)
    ]


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    login_findings = [("account", "joe"), ("short_secret", "hunter2")]
    cases = {
        "password: hunter2": [],
        BARE_KEY: [],
        "user=joe host=db.example.com": [],
        f"password: hunter2 {BARE_KEY}": [],
        "user=joe\npassword: hunter2": login_findings,
        "password: hunter2 😀 user=joe": login_findings[::-1],
        "user=joe\n \npassword: hunter2": [],
        "password: hunter2\n[other]\nuser=joe": [],
        f"user=joe{' ' * 190}password: hunter2": login_findings,
        f"user=joe{' ' * 191}password: hunter2": login_findings,
        f"{ACCESS},{BARE_KEY}": [("access", ACCESS), ("bare_key", BARE_KEY)],
        f"{ACCESS}\n\n{BARE_KEY}": [("access", ACCESS)],
        "mysql://joe:pw@db.example:33/x": [
            ("url_user", "joe"),
            ("url_password", "pw"),
            ("service", "db.example:33"),
        ],
        "mysql://db.example.com/x": [],
        "Server=db.example.com;Pwd=letmein;": [
            ("host", "db.example.com"),
            ("passphrase", "letmein"),
        ],
        f"see ghp_{'x' * 30}.": [("vendor_token", f"ghp_{'x' * 30}")],
    }
    assert dict(zip(cases, collect_findings(spark, cases))) == cases


def test_links_and_redacts_matches_at_any_distance_within_scope(spark):
    # Synthetic config files that use the synthetic credentials above.
    filler = "retries = 3\n" * 2000
    cases = {
        f"[db]\nuser=joe\n{filler}password: hunter2": f"[db]\nuser=?\n{filler}password: ?",
        f"pwd=letmein\n{filler}host=db.example.com": f"pwd=?\n{filler}host=?",
        f"{ACCESS}\n{filler}{BARE_KEY}": f"?\n{filler}?",
        f"{ACCESS}\n{filler}\n{BARE_KEY}": f"?\n{filler}\n{BARE_KEY}",
        f"{BARE_KEY}\n{filler}[other]\n{ACCESS}": f"{BARE_KEY}\n{filler}[other]\n?",
    }
    redacted_df = redact_credentials(
        find_credentials(make_documents_df(spark, cases)), placeholder="?"
    )
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(cases.values())
    )


def test_linking_matches_brute_force(spark):
    rng, texts, expected = random.Random(5), [], []
    assignments = {
        "account": ("user=", "joe"),
        "passphrase": ("pwd=", "letmein"),
        "host": ("host=", "db"),
    }
    for _ in range(100):
        text, spans = "", []
        for kind in rng.choices(list(assignments), k=rng.randrange(12)):
            text += rng.choice([" ", "\n", "\n\n", " " * 95, " " * 190]) + "".join(
                assignments[kind]
            )
            spans.append((kind, len(text) - len(assignments[kind][1]), len(text)))
        linked_spans = {
            span
            for a in spans
            for b in spans
            if (a[0] == "passphrase") != (b[0] == "passphrase") and a[2] < b[1]
            if "\n\n" not in text[a[2] : b[1]]
            for span in (a, b)
        }
        texts.append(text)
        expected.append(
            [
                (span[0], assignments[span[0]][1])
                for span in spans
                if span in linked_spans
            ]
        )
    assert collect_findings(spark, texts) == expected


def test_redaction_handles_edge_case_rows_and_conflicting_columns(spark):
    text_with_secrets = f'\ufeff😀 token="{"ab" * 10}" and {ACCESS}'
    docs_df = spark.createDataFrame(
        [
            (None, None),
            (1, text_with_secrets),
            (1, text_with_secrets),
            (2, "clean"),
            (3, ""),
        ],
        DOCUMENT_SCHEMA,
    )
    redacted_df = redact_credentials(
        find_credentials(add_conflicting_columns(docs_df, "credentials", "start")),
        placeholder="?",
    )
    redacted_row = (1, '\ufeff😀 token="?" and ?')
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (None, None),
        redacted_row,
        redacted_row,
        (2, "clean"),
        (3, ""),
    ]
    assert_columns_preserved(redacted_df, "start")
    assert find_credentials(docs_df.limit(0)).isEmpty()
