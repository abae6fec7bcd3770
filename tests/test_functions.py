import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from cinelake.functions import json_values, keys, movies, text, times
from tests.support import evaluate_column_function


def test_tokenizes_into_han_bigrams_and_whole_words(spark):
    cases = {
        "电影好看": ["电影", "影好", "好看"],
        "好3D电影Ok_go x": ["3d", "电影", "ok", "go"],
        "𠮷野家😀ＯＫ２": ["𠮷野", "野家", "ｏｋ２"],
        "CafÉ cafe\u0301s Дом": ["café", "cafe", "дом"],
        "好，看": [],
        "": [],
        None: [],
    }
    assert evaluate_column_function(spark, text.pair_terms, cases) == list(
        cases.values()
    )


def test_replaces_invalid_utf8_per_unicode_recommendation(spark):
    # Generate deliberately corrupted text from the boundary values of UTF-8's byte ranges.
    boundary_bytes = b"A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe4\xed\xf0\xf4\xf5\xff"
    values = [
        bytes(random.Random(seed).choices(boundary_bytes, k=seed % 7))
        for seed in range(2000)
    ]
    assert evaluate_column_function(spark, text.decode_utf8, values, "binary") == [
        value.decode(errors="replace") for value in values
    ]


def test_utf16_length_and_whitespace_trimming(spark):
    assert evaluate_column_function(spark, text.utf16_length, ["a好😀", "", None]) == [
        4,
        0,
        None,
    ]
    assert evaluate_column_function(
        spark, text.strip_blanks, ["\x00\n a\tb \r\n", "\u3000a\xa0", " \n"]
    ) == ["a\tb", "\u3000a\xa0", ""]


def test_row_keys_split_at_first_hyphen_and_reversal_round_trips(spark):
    def reverse_key_prefix(key):
        return keys.build_review_key(
            keys.extract_movieid_from_key(key),
            keys.reviewid_of_key(key),
            reverse_movieid=True,
        )

    row_keys = ["50120-77", "123-4-5", "123", "123-", "-9", ""]
    assert evaluate_column_function(spark, keys.reviewid_of_key, row_keys) == [
        "77",
        "4-5",
        None,
        "",
        "9",
        None,
    ]
    assert evaluate_column_function(spark, reverse_key_prefix, row_keys) == [
        "02105-77",
        "321-4-5",
        "321",
        "321-",
        "-9",
        "",
    ]
    assert (
        evaluate_column_function(
            spark, lambda key: reverse_key_prefix(reverse_key_prefix(key)), row_keys
        )
        == row_keys
    )


def test_offset_keys_split_at_last_hyphen(spark):
    offset_keys = ["a-b.db.t-12", "-0", "owner", "t-x", "t-1234567890", "t-1\n"]
    assert evaluate_column_function(spark, keys.topic_of_key, offset_keys) == [
        "a-b.db.t",
        "",
        None,
        None,
        None,
        None,
    ]
    assert evaluate_column_function(spark, keys.partition_of_key, offset_keys) == [
        12,
        0,
        None,
        None,
        None,
        None,
    ]
    assert (
        evaluate_column_function(
            spark, keys.usable_offset, ["007", "", "-1", " 1", "1\n", "9" * 19]
        )
        == [7] + [None] * 5
    )


def test_json_values_cast_to_target_type_or_null(spark):
    def decode_values(data_type, values):
        return evaluate_column_function(
            spark, lambda value: json_values.decode_json_value(value, data_type), values
        )

    assert decode_values("date", ["13396", "-1", "n/a", "99999999"]) == [
        date(2006, 9, 5),
        date(1969, 12, 31),
        None,
        None,
    ]
    assert decode_values("int", ["7", "2147483648", "1.5", ""]) == [7, None, None, None]
    assert decode_values("double", ["7.5", "1e2", "NaN", "1e999", "1d", "true"]) == [
        7.5,
        100,
        None,
        None,
        None,
        None,
    ]
    assert decode_values("timestamp_ntz", ["1539469197000", "9" * 18]) == [
        datetime(2018, 10, 14, 6, 19, 57),
        None,
    ]


def test_timestamp_formatting_ignores_session_time_zone(spark):
    # This wall-clock time does not exist in the test session's time zone.
    timestamps = [datetime(2024, 3, 10, 2, 30, 5, 999_000, tzinfo=UTC)]
    assert evaluate_column_function(
        spark, times.format_instant, timestamps, "timestamp"
    ) == ["2024-03-10 02:30:05"]
    assert evaluate_column_function(
        spark,
        lambda value: times.format_instant(value, "MM-dd"),
        timestamps,
        "timestamp",
    ) == ["03-10"]
    with pytest.raises(ValueError, match="layout"):
        times.format_instant("value", "dd/MM")


def test_floor_to_interval_is_start_inclusive_and_handles_pre_epoch_times(spark):
    def floor_millis(millis):
        return F.unix_millis(times.floor_to_interval(F.timestamp_millis(millis), 18))

    assert evaluate_column_function(
        spark, floor_millis, [17_999, 18_000, -1], "bigint"
    ) == [0, 18_000, -18_000]


def test_load_timestamp_requires_time_zone(spark):
    load_timestamp = times.get_load_timestamp(datetime(2024, 3, 9, 18, tzinfo=UTC))
    assert spark.range(1).select(load_timestamp).first()[0] == datetime(2024, 3, 10, 2)
    with pytest.raises(ValueError, match="time zone"):
        times.get_load_timestamp(datetime(2024, 3, 9, 18))


def test_parses_free_text_movie_fields(spark):
    assert evaluate_column_function(
        spark, movies.list_entries, ["b / a//b/ \tc ", " / ", None]
    ) == [["b", "a", "\tc"], [], []]
    assert evaluate_column_function(
        spark, movies.release_year, ["1999-01(x)", "tba", "199", "１９９９"]
    ) == [1999, None, None, None]
    assert evaluate_column_function(
        spark, movies.percentage, ["42.8%", "7%", "7.%", "7", "7%\n"]
    ) == [42.8, 7, None, None, None]
    assert evaluate_column_function(
        spark, lambda _: movies.parse_stars("value"), ["5", "0", " 5", "none"]
    ) == [5, None, None, None]
