"""Tests for URL blocklists and allowlists. All lists and URLs are synthetic."""

import random

from pyspark.sql import functions as F

from cinelake.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals
from tests.llm.support import assert_columns_preserved, add_conflicting_columns
from tests.support import collect_sorted_rows

URL_LIST_ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, listed_at long, expires_at long"
)
CAPTURE_SCHEMA = "id long, url string, fetched_at long"


def test_builds_validity_intervals_from_timestamped_entries(spark):
    entries = [
        *[("l", "A.example", "block", 10, None)] * 2,
        ("l", "http://a.example/", "allow", 10, None),
        ("l", "*.a.example.", "remove", 20, None),
        ("l", "a.example", "allow", 30, 50),
        ("l", "a.example", "block", 40, 45),
        (None, "a.example/X/", "block", 5, None),
        ("l", "b.example", "block", 9, 9),
        ("l", None, "block", 1, None),
        ("l", "/path", "block", 1, None),
        ("l", "c.example", "unknown", 1, None),
        ("l", "c.example", None, 1, None),
        ("l", "c.example", "block", None, None),
    ]
    intervals_df = build_validity_intervals(
        spark.createDataFrame(entries, URL_LIST_ENTRY_SCHEMA)
    )
    assert collect_sorted_rows(
        intervals_df,
        "list_name",
        "pattern",
        *map(F.unix_seconds, ["valid_from", "valid_to"]),
        "action",
    ) == [
        ("", "a.example/X", 5, None, "block"),
        ("l", "a.example", 10, 20, "block"),
        ("l", "a.example", 30, 40, "allow"),
        ("l", "a.example", 40, 45, "block"),
    ]


def test_block_decisions_match_brute_force_point_in_time_lookup(spark, like_a_cluster):
    rng = random.Random(23)
    hosts = ["hot.example"] * 4 + ["a.hot.example", "shot.example", "example"]
    paths = ["", "", "/a", "/a/b", "/ab"]
    entries = [
        (
            rng.choice("xy"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            listed_at,
            expires_at,
        )
        for listed_at in rng.choices(range(100), k=150)
        for expires_at in rng.choices([None, listed_at + 5])
    ]
    captures = [
        (capture_id, rng.choice(hosts) + rng.choice(paths), rng.randrange(-5, 110))
        for capture_id in range(600)
    ]

    def get_expected_decision(url, fetched_at):
        history = sorted(
            (e for e in entries if e[3] <= fetched_at),
            key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] is None),
        )
        host, _, path = url.partition("/")
        matches = [
            (
                -pattern.count("."),
                -pattern.count("/"),
                action != "block",
                list_name,
                pattern,
            )
            for list_name, pattern, action, _, expires_at in {
                entry[:2]: entry for entry in history
            }.values()
            for domain, slash, prefix in [pattern.partition("/")]
            if action != "remove" and (expires_at is None or fetched_at < expires_at)
            if f".{host}".endswith(f".{domain}")
            and f"/{path}/".startswith(f"{slash}{prefix}/")
        ]
        *_, is_allowed, list_name, pattern = min(matches, default=(True, None, None))
        return not is_allowed, list_name, pattern

    result_df = apply_url_lists(
        spark.createDataFrame(captures, CAPTURE_SCHEMA),
        spark.createDataFrame(entries, URL_LIST_ENTRY_SCHEMA),
    )
    expected = [
        (capture_id, *get_expected_decision(url, fetched_at))
        for capture_id, url, fetched_at in captures
    ]
    assert (
        collect_sorted_rows(
            result_df, "id", "blocked", "entry.list_name", "entry.pattern"
        )
        == expected
    )


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    entries_df = spark.createDataFrame(
        [("l", pattern, "block", 0, None) for pattern in ("bad.example/x", "[::1]")],
        URL_LIST_ENTRY_SCHEMA,
    )
    blocked_urls = [
        " HTTPS://me:pw@WWW.Bad.Example.:8080/x/y?z#w",
        "//bad.example//x" + "/y" * 50_000,
        "http://[::1]:80/",
    ]
    allowed_urls = [None, "", "?", "http://bad.example/X"]
    allowed_urls += [
        "http://bad.example@good.example/x",
        "http://good.example?@bad.example/x",
    ]
    input_rows = [
        (None, blocked_urls[0], None),
        *((1, url, 5) for url in blocked_urls * 2),
        *((2, url, 5) for url in allowed_urls),
    ]
    captures_df = add_conflicting_columns(
        spark.createDataFrame(input_rows, CAPTURE_SCHEMA),
        "blocked",
        "entry",
        "pattern",
        "time",
        "block",
    )
    result_df = apply_url_lists(
        captures_df, add_conflicting_columns(entries_df, "rank", "age")
    )
    assert collect_sorted_rows(result_df.groupBy("id", "blocked").count()) == [
        (None, False, 1),
        (1, True, 6),
        (2, False, 6),
    ]
    assert_columns_preserved(result_df, "pattern", "time", "block")
    assert apply_url_lists(captures_df.limit(0), entries_df.limit(0)).isEmpty()
