import json

import pytest

from cinelake.addresses import parse_kafka_address
from cinelake.cli import build_parser, main
from cinelake.plans import gc_logs_sql, keywords_sql, replication_sql, stores_sql
from cinelake.sinks.stores import ReviewStore
from cinelake.sources import kafka
from cinelake.streaming.replication import Replica
from tests.builders import END, URL, make_cdc_messages
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def run(spark, data_dir, tmp_path):
    def run_command(command):
        args = build_parser().parse_args(
            [arg.format(data=data_dir, out=tmp_path) for arg in command.split()]
        )
        args.run(spark, args)

    return run_command


def test_replication_review_ingestion_and_keywords_end_to_end(
    spark, data_dir, tmp_path, run
):
    cdc_args = "--source {data}/cdc_messages.parquet --target {out}/replica --load-time 2024-03-09T18:00Z"
    run(f"replicate {cdc_args} --seed {{data}}")
    run("""ingest-reviews --source {data}/review_messages.parquet --seed {data}
           --store {out}/store --metrics {out}/metrics --progress {out}/progress""")
    run("compact --replica {out}/replica --store {out}/store")
    run("""keywords --reviews {out}/store --comments {out}/replica/tables/movie_essay
           --stop-words {data}/word_lists.parquet --output {out}/keywords""")
    keywords_df = spark.read.parquet(str(tmp_path / "keywords")).select(
        "scope", "movieid", "rank", "term", "score"
    )
    assert_matches_sql(keywords_df, data_dir, keywords_sql.KEYWORDS_AFTER_FEEDS)

    run(f"backfill {cdc_args} --table doulist")
    lists_df = Replica(spark, str(tmp_path / "replica")).read("doulist")
    assert_matches_sql(lists_df, data_dir, replication_sql.MERGED_LISTS)


def test_files_are_ingested_published_and_previewed(spark, tmp_path, run, capsys):
    (tmp_path / "reviews").mkdir()
    (tmp_path / "reviews" / "12345").write_text(f"{URL}6/:::fine\n{END}\n")
    (tmp_path / "reviews" / "54321").write_text(f"{URL}7/:::good\n{END}\n")
    run(
        "ingest-files --source {out}/reviews --store {out}/store --progress {out}/ingested --per-batch 1"
    )
    run(
        "tail-files --source {out}/reviews --store {out}/tailed --positions {out}/positions"
    )
    for store_name in ("store", "tailed"):
        stored_rows = collect_sorted_rows(
            ReviewStore(spark, str(tmp_path / store_name)).read(), "row_key", "content"
        )
        assert stored_rows == [("12345-6", "fine"), ("54321-7", "good")]
    assert len(list((tmp_path / "ingested" / "commits").glob("[0-9]*"))) == 2
    run(
        "publish-files --source {out}/reviews --topic {out}/topic --progress {out}/published"
    )
    run("preview --source {out}/topic --output {out}/preview")
    assert "value_text" in capsys.readouterr().out


def test_writes_results_to_output_path(spark, data_dir, tmp_path, run):
    run("gc-scan --logs {data}/text_files.parquet --output {out}/events")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "events")),
        data_dir,
        gc_logs_sql.FLAGGED_EVENTS,
    )
    run("query count_rows {data} --output {out}/sizes")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "sizes")), data_dir, stores_sql.TABLE_SIZES
    )


def test_missing_store_path_raises_file_not_found(run):
    with pytest.raises(FileNotFoundError, match="typo"):
        run(
            "keywords --reviews {out}/typo --comments {data}/movie_essay.parquet --stop-words none --output {out}/k"
        )


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("job_movie_keywords") for line in lines) and all(
        line.endswith(".") for line in lines
    )


def test_kafka_read_options_use_saved_offsets_and_cli_flags(
    spark, tmp_path, run, monkeypatch
):
    def raise_with_options(spark, options, stream):
        raise ConnectionError(options)

    def capture_read_options(command):
        with pytest.raises(ConnectionError) as exc_info:
            run(command)
        return exc_info.value.args[0]["startingOffsets"], int(
            exc_info.value.args[0]["maxOffsetsPerTrigger"]
        )

    monkeypatch.setattr(kafka, "count_partitions", lambda *_: {"topic": 2})
    monkeypatch.setattr(kafka, "load_records", raise_with_options)
    Replica(spark, str(tmp_path)).ledger.advance(
        make_cdc_messages(spark, [None] * 3), "first", "replication"
    )
    saved_offsets = json.dumps({"topic": {"0": 3, "1": kafka.EARLIEST_OFFSET}})
    source_arg = "--source kafka://broker/topic"
    assert capture_read_options(
        f"replicate {source_arg} --target {{out}} --per-batch 9"
    ) == (saved_offsets, 9)
    assert (
        capture_read_options(f"catch-up {source_arg} --target {{out}}")[0]
        == saved_offsets
    )
    assert capture_read_options(f"preview {source_arg} --output {{out}}") == (
        "earliest",
        kafka.MESSAGES_PER_BATCH,
    )
    assert (
        capture_read_options(f"preview {source_arg} --output {{out}} --start latest")[0]
        == "latest"
    )


def test_parses_kafka_addresses():
    assert parse_kafka_address("kafka://a:9092,b:9092/one,two") == (
        "a:9092,b:9092",
        "one,two",
    )
    assert parse_kafka_address("s3a://bucket/messages") is None
    with pytest.raises(ValueError, match="topics"):
        parse_kafka_address("kafka://a:9092")
