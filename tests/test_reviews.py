import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.operators.files import split_file_contents
from cinelake.operators.gc_logs import scan_gc_logs
from cinelake.operators.reviews import (
    ReviewFormat,
    get_valid_frames,
    parse_file_frames,
    parse_message_frames,
    extract_message_reviews,
)
from cinelake.schemas import TEXT_FILE_SCHEMA
from cinelake.sources.text_files import read_text_folder
from tests.builders import END, START_TIME, URL, make_review_frame, review_messages
from tests.support import collect_sorted_rows

PADDING = "x" * 90


def make_files_df(spark, files):
    return spark.createDataFrame(
        [(str(path), START_TIME, content) for path, content in files.items()],
        TEXT_FILE_SCHEMA,
    )


def write_files(files):
    for path, content in files.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())


def test_extracts_zero_or_more_reviews_per_message(spark):
    two_reviews = (
        make_review_frame(1291559, 16456)
        + END
        + END
        + make_review_frame(1291560, 7, f"a ::: b {URL}9/:::c")
        + END
        + "\n"
    )
    # Deliberately corrupt one byte in the header and one in the body.
    corrupted = (
        make_review_frame(55555, 1, PADDING + "?")
        .encode()
        .replace(b"\x01", b"\xc2")
        .replace(b"?", b"\xff")
    )
    reviews = extract_message_reviews(
        review_messages(spark, [two_reviews, None, "", corrupted])
    )
    actual = collect_sorted_rows(reviews, "msg_offset", "pos", "row_key", "content")
    assert [row[:3] for row in actual] == [
        (0, 0, "1291559-16456"),
        (0, 2, "1291560-7"),
        (3, 0, "55555-1"),
    ]
    assert [row[3] for row in actual[1:]] == [
        f"a ::: b {URL}9/:::c",
        PADDING + "\ufffd",
    ]


def test_invalid_frames_report_first_matching_rejection_reason(spark):
    header = f"/reviews/12345{URL}1/:::"
    cases = [
        (header.ljust(90, "x"), "short"),
        (header.ljust(91, "x"), None),
        (header.ljust(89, "x") + "😀", None),
        (header.ljust(91), None),
        (f"/reviews/12345 1/:::{PADDING}", "no_url"),
        (f"/reviews/12345:::{URL}1/{PADDING}", "no_separator"),
        (f"/reviews/12345{URL}/:::{PADDING}", "no_reviewid"),
        (f"/job20001/reviews/1234{URL}55555/:::{PADDING}", "no_movieid"),
        (f"{URL}1/:::/reviews/12345{PADDING}", "no_movieid"),
    ]
    frames = parse_message_frames(
        review_messages(spark, [END.join([*(frame for frame, _ in cases), " \n\x00"])])
    )
    assert [
        row[1:] for row in collect_sorted_rows(frames, "pos", "frame", "reason")
    ] == cases


def test_review_format_is_configurable(spark):
    review_format = ReviewFormat(delimiter="|*|", url_prefix="r?id=", min_units=0)
    reviews = extract_message_reviews(
        review_messages(
            spark, ["/reviews/12345r?id=6/:::a|*|/reviews/54321r?id=7/:::b"]
        ),
        review_format,
    )
    assert collect_sorted_rows(reviews, "row_key", "content") == [
        ("12345-6", "a"),
        ("54321-7", "b"),
    ]


REVIEW_BODY_STRATEGY = st.text().filter(lambda body: END not in body)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(10_000, 10**9), st.integers(0, 10**9), REVIEW_BODY_STRATEGY
        ),
        min_size=10,
        max_size=40,
    )
)
def test_review_serialization_round_trips(spark, reviews):
    message = "".join(make_review_frame(*review) + END for review in reviews)
    parsed = extract_message_reviews(
        review_messages(spark, [message]), ReviewFormat(min_units=0)
    )
    trim_chars = "".join(map(chr, range(33)))
    expected = [
        (pos, str(movie), str(review), body.strip(trim_chars))
        for pos, (movie, review, body) in enumerate(reviews)
    ]
    assert (
        collect_sorted_rows(parsed, "pos", "movieid", "reviewid", "content") == expected
    )


def test_file_frames_take_movie_id_from_filename_and_have_no_min_length(spark):
    content = f"{URL}1/:::a\n{END}\njunk{END}{URL}2/:::two\nlines"
    files = {
        "/job20001/reviews/m12345.txt": content,
        "/job20001/reviews/1234": content,
        "/logs/12345": content,
    }
    frames = parse_file_frames(make_files_df(spark, files))
    assert collect_sorted_rows(
        get_valid_frames(frames), "pos", "row_key", "content"
    ) == [(0, "12345-1", "a"), (2, "12345-2", "two\nlines")]
    assert collect_sorted_rows(frames.groupBy("reason").count()) == [
        (None, 2),
        ("no_movieid", 2),
        ("no_url", 2),
    ]


def test_reading_folder_in_small_splits_matches_whole_file_input(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(5)
    large_content = (
        "".join(
            rng.choice(["好看", "a-", "\n", "\r\n", "\r", f"\n{END}", "text "])
            for _ in range(4000)
        )
        + "end"
    )
    files = {
        tmp_path / "a b+c%20" / "large": large_content,
        tmp_path / "small": f"{END}one",
    }
    write_files(files)
    for delimiter in (END, None):
        actual = split_file_contents(
            read_text_folder(spark, str(tmp_path), delimiter), delimiter
        )
        expected = split_file_contents(make_files_df(spark, files), delimiter)
        assert collect_sorted_rows(
            actual, "path", "pos", "piece"
        ) == collect_sorted_rows(expected, "path", "pos", "piece")


def test_gc_timings_are_parsed_per_line_and_flagged_above_threshold(spark, tmp_path):
    log = (
        "[Times: user=0.50 sys=0.00, real=0.50 secs]\r\n\r"
        "user=0.01 sys=0.51, real=0.02 then user=1.25 sys=0.00, real=10.125\n"
        "user=0,05 sys=0,00, real=0,02\nuser=0.05 sys=0.00, real=0."
    )
    files = {
        tmp_path / "node" / "worker_gc.log": log,
        tmp_path / "worker.out": log,
        tmp_path / "empty_gc.log": "",
    }
    write_files(files)
    for source in (make_files_df(spark, files), read_text_folder(spark, str(tmp_path))):
        assert collect_sorted_rows(scan_gc_logs(source).drop("path")) == [
            (1, 1, 0.5, 0.0, 0.5, False),
            (3, 1, 0.01, 0.51, 0.02, True),
            (3, 2, 1.25, 0.0, 10.125, True),
        ]
    assert (
        scan_gc_logs(make_files_df(spark, files), threshold=2).filter("is_slow").count()
        == 1
    )
