import json
import random
from datetime import date
from decimal import Decimal
from functools import partial
from itertools import groupby

from pyspark.sql import functions as F
from cinelake.operators.changes import (
    Capture,
    compact_log,
    route_changes,
    extract_table_changes,
    unwrap_events,
)
from cinelake.operators.offsets import (
    get_consumed_messages,
    compute_consumer_lag,
    get_pending_messages,
)
from cinelake.schemas import (
    CDC_MESSAGE_SCHEMA,
    COMMENTS,
    LIST_MEMBERS,
    REVIEW_METADATA,
    SAVED_OFFSET_SCHEMA,
)
from tests.builders import timestamp_at, make_cdc_event, make_cdc_messages, table
from tests.support import collect_sorted_rows

GOOD = make_cdc_event("movie_essay", {"id": 1})


def test_routes_each_message_to_first_matching_outcome(spark):
    # The malformed values are synthetic.
    cases = [
        (None, "tombstone"),
        ("", "malformed"),
        ("null", "malformed"),
        ("connection reset", "malformed"),
        (f"[{GOOD}]", "malformed"),
        (GOOD[:-1], "malformed"),
        (GOOD + " x", "malformed"),
        (GOOD + "}", "malformed"),
        (GOOD + GOOD, "malformed"),
        (GOOD + ', "more": 1', "malformed"),
        (GOOD.replace("1", "tru"), "malformed"),
        (GOOD.replace("1", "01.5"), "malformed"),
        (GOOD.replace("1", "1."), "malformed"),
        (GOOD.replace('"id": 1', "1.5: 2.5"), "malformed"),
        (GOOD.replace('"id"', "'id'"), "malformed"),
        (json.dumps({"id": 1}), "malformed"),
        (
            json.dumps({"schema": {"name": "films.movie_essay"}, "payload": {"id": 1}}),
            "malformed",
        ),
        (
            json.dumps(
                {
                    "schema": {"name": ["s.films.movie_essay.Value"]},
                    "payload": {"id": 1},
                }
            ),
            "malformed",
        ),
        (make_cdc_event("movie_essay", {"id": 1}, database="test"), "filtered"),
        (make_cdc_event("trick_url", {"id": 1}), "filtered"),
        (make_cdc_event("Movie_Essay", {"id": 1}), "unknown_table"),
        (make_cdc_event("movie_essay", None), "no_row"),
        (make_cdc_event("movie_essay", [{"id": 1}]), "no_row"),
        (make_cdc_event("movie_essay", '{"id": 1}'), "no_row"),
        (
            make_cdc_event(
                "movie_essay", {"before": {"id": 1}, "after": None}, kind="Envelope"
            ),
            "no_row",
        ),
        (
            make_cdc_event("movie_essay", {"after": '{"id": 1}'}, kind="Envelope"),
            "no_row",
        ),
        (make_cdc_event("movie_essay", {}), "bad_key"),
        (make_cdc_event("movie_essay", {"id": None}), "bad_key"),
        (make_cdc_event("movie_essay", {"id": "n/a"}), "bad_key"),
        (make_cdc_event("movie_essay", {"id": 1.5}), "bad_key"),
        (make_cdc_event("movie_essay", {"id": 2**63}), "bad_key"),
        (make_cdc_event("movie_essay", {"fetch": {"id": 1}}), "bad_key"),
        (f" {GOOD}\n", "load"),
        (make_cdc_event("movie_essay", {"ID": str(-(2**63))}), "load"),
        (make_cdc_event("movie_essay", {"after": {"Id": 1}}, kind="Envelope"), "load"),
    ]
    routed_df = route_changes(make_cdc_messages(spark, [value for value, _ in cases]))
    assert [
        row[1:]
        for row in collect_sorted_rows(routed_df, "msg_offset", "msg_value", "outcome")
    ] == cases
    assert collect_sorted_rows(routed_df.filter("id IS NOT NULL"), "id") == [
        (-(2**63),),
        (1,),
        (1,),
    ]
    assert routed_df.filter(
        "outcome = 'malformed' AND coalesce(db_name, table_name) IS NOT NULL"
    ).isEmpty()


def test_capture_filter_is_configurable(spark):
    values = [
        GOOD,
        make_cdc_event("movie_essay", {"id": 1}, "test"),
        make_cdc_event("doulist", {"id": 1}, "test"),
    ]
    routed_df = route_changes(
        make_cdc_messages(spark, values), Capture(("test",), ("doulist",))
    )
    assert collect_sorted_rows(routed_df, "msg_offset", "outcome") == [
        (0, "filtered"),
        (1, "load"),
        (2, "filtered"),
    ]


def test_fields_resolve_to_first_match_by_normalized_name(spark):
    payloads = [
        {
            "id": 1,
            "userName": " first\n",
            "user_name": "second",
            "COMMENT_TIME": "13396",
            "usefulNum": "3",
        },
        {
            "title": 42,
            "id": "2",
            "user_name": None,
            "UserName": "second",
            "comment_time": "n/a",
            "useful_num": 2**31,
        },
        {
            "id": 3,
            "user_name": "in order",
            "title": "😀",
            "comment_time": -1,
            "useful_num": 0,
            "extra": 1,
        },
    ]
    values = [make_cdc_event("film_critics", payload) for payload in payloads]
    values.append(
        make_cdc_event("film_critics", {"id": 4}).replace(
            "film_critics", "\\u0066ilm_critics"
        )
    )
    columns = ["id", "user_name", "title", "comment_time", "useful_num"]
    assert collect_sorted_rows(
        extract_table_changes(
            make_cdc_messages(spark, values), REVIEW_METADATA, columns
        ),
        *columns,
    ) == [
        (1, " first\n", None, date(2006, 9, 5), 3),
        (2, None, "42", None, None),
        (3, "in order", "😀", date(1969, 12, 31), 0),
        (4, None, None, None, None),
    ]


def test_preserves_original_text_of_json_numbers(spark):
    literals = [
        "1.50",
        "1e3",
        "12345678.5",
        "0.12345678901234567890123",
        "-1E+400",
        "-0",
        "123456789012345678901234",
    ]
    row = {
        "id": 1,
        "user_name": 'say \\"1.50", 2.50]' * 3000,
        "title": "?",
        "comment_rate": 4.5,
    }
    for kind, payload in [("Value", row), ("Envelope", {"after": row})]:
        values = [
            make_cdc_event("film_critics", payload, kind=kind).replace('"?"', literal)
            for literal in literals
        ]
        messages_df = make_cdc_messages(spark, values)
        decoded = collect_sorted_rows(
            extract_table_changes(messages_df, REVIEW_METADATA),
            "msg_offset",
            "title",
            "user_name",
            "comment_rate",
        )
        assert decoded == [
            (offset, literal, row["user_name"], 4.5)
            for offset, literal in enumerate(literals)
        ]
    parse_json_exact = partial(json.loads, parse_float=Decimal)
    unwrapped = [
        parse_json_exact(row_json)
        for _, row_json in collect_sorted_rows(
            unwrap_events(messages_df), "msg_offset", "row_json"
        )
    ]
    assert unwrapped == [
        parse_json_exact(value)["payload"]["after"] for value in values
    ]


def test_unwraps_envelopes_to_after_image(spark):
    after = {"id": 15, "title": "x", "author": None}
    payloads = [
        {
            "after": after,
            "source": {"db": "test", "table": "tbl"},
            "op": "c",
            "ts_ms": 5000,
        },
        {"after": {"ID": 1}, "source": 7, "ts_ms": "soon"},
        {"before": after, "after": None, "op": "d"},
    ]
    events_df = unwrap_events(
        make_cdc_messages(
            spark,
            [make_cdc_event("tbl", p, kind="Envelope") for p in payloads]
            + [GOOD, None],
        )
    )
    columns = [
        "msg_offset",
        "db_name",
        "table_name",
        "op",
        F.unix_millis("event_time"),
        "row_id",
    ]
    assert collect_sorted_rows(events_df, *columns) == [
        (0, "test", "tbl", "c", 5000, "15"),
        (1, None, None, None, None, None),
    ]
    assert json.loads(events_df.orderBy("msg_offset").first().row_json) == after


def test_compaction_ignores_tombstones_and_replays_and_keeps_keyless_messages(spark):
    log_rows = [
        (0, 1, "a", "old"),
        (0, 2, "a", "new"),
        (0, 2, "a", "new"),
        (0, 3, "a", None),
    ]
    log_rows += [
        (1, 1, None, "x"),
        (1, 1, None, "x"),
        (1, 2, None, "y"),
        (1, 3, "b", None),
    ]
    messages_df = spark.createDataFrame(
        [
            ("t", partition, offset, timestamp_at(-offset), key, value)
            for partition, offset, key, value in log_rows
        ],
        CDC_MESSAGE_SCHEMA,
    )
    compacted_df = compact_log(messages_df)
    assert collect_sorted_rows(compacted_df, "msg_value", "versions") == [
        ("new", 2),
        ("x", 1),
        ("y", 1),
    ]
    assert collect_sorted_rows(
        compact_log(compacted_df.drop("versions")), "msg_value"
    ) == collect_sorted_rows(compacted_df, "msg_value")


def test_saved_offsets_split_log_into_consumed_and_pending(spark):
    log_rows = [
        ("a-b", partition, offset, timestamp_at(offset), None, None)
        for partition in range(4)
        for offset in (9, 10, 20)
    ]
    messages_df = spark.createDataFrame(log_rows + log_rows[:3], CDC_MESSAGE_SCHEMA)
    offset_rows = [("g", "a-b-0", "10"), ("g", "a-b-1", "oops"), ("g", "a-b-3", "22")]
    offset_rows += [("h", "a-b-2", "21"), ("h", "z-0", "1")]
    offsets_df = spark.createDataFrame(offset_rows, SAVED_OFFSET_SCHEMA)
    consumed_df = get_consumed_messages(messages_df, offsets_df, "g")
    assert collect_sorted_rows(
        consumed_df.distinct(), "msg_partition", "msg_offset"
    ) == [(0, 9), (3, 9), (3, 10), (3, 20)]
    assert collect_sorted_rows(
        consumed_df.union(get_pending_messages(messages_df, offsets_df, "g"))
    ) == collect_sorted_rows(messages_df)
    assert collect_sorted_rows(
        compute_consumer_lag(offsets_df, messages_df), "ledger_key", "status", "pending"
    ) == [
        ("a-b-0", "behind", 2),
        ("a-b-1", "malformed", None),
        ("a-b-2", "current", 0),
        ("a-b-3", "out_of_range", 0),
        ("z-0", "unknown_partition", 0),
    ]
