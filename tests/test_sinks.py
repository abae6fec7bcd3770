import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from cinelake.operators.grouping import add_up, latest_per_key
from cinelake.schemas import CDC_MESSAGE_SCHEMA, COMMENTS, SAVED_OFFSET_SCHEMA
from cinelake.sinks.batch_log import BatchLog
from cinelake.sinks.datasets import write_dataset
from cinelake.sinks.keyed_table import KeyedTable
from cinelake.sinks.stores import OffsetLedger
from cinelake.sources import kafka
from tests.builders import START_TIME, table
from tests.support import collect_sorted_rows


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "odd [name]*"), "id bigint")
    assert log.read().dtypes == [("id", "bigint")]
    failing_df = spark.range(8, numPartitions=8).filter(
        F.assert_true(F.col("id") < 7, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        log.append(failing_df, "one")
    assert "one" not in log and log.read().isEmpty()
    log.append(spark.range(2), "one")
    log.append(spark.range(5), "one")
    assert (log.labels(), collect_sorted_rows(log.read())) == (["one"], [(0,), (1,)])


def test_upsert_keeps_latest_version_regardless_of_batch_order(spark, tmp_path):
    schema = "id int, value string, version int"
    target = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["id"],
        partial(latest_per_key, version=["version"]),
    )
    target.seed(
        spark.createDataFrame([(1, "seeded"), (2, "seeded")], "id int, value string")
    )
    target.upsert(
        spark.createDataFrame([(1, None, 9), (1, "old", 2), (3, "old", 1)], schema), "a"
    )
    target.upsert(
        spark.createDataFrame(
            [(5, 1, "late"), (4, 3, "new")], "version int, id int, value string"
        ),
        "b",
    )
    assert collect_sorted_rows(target.read()) == [
        (1, None, 9),
        (2, "seeded", None),
        (3, "new", 4),
    ]
    target.compact()
    target.upsert(
        spark.createDataFrame([(1, "later still", 6), (2, "new", 1)], schema), "c"
    )
    assert collect_sorted_rows(target.read()) == [
        (1, None, 9),
        (2, "new", 1),
        (3, "new", 4),
    ]
    assert collect_sorted_rows(target.rows_for(spark.range(2))) == [(1, None, 9)]


def test_sums_are_correct_after_replays_batch_merges_and_compaction(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            "id bigint, n bigint",
            ["id"],
            add_up,
            accumulate=True,
            fold_every=2,
        )

    increments = spark.range(2).withColumn("n", F.lit(1).cast("bigint"))
    open_table().seed(increments)
    for label in "aabbccddee":
        open_table().upsert(increments, label)
    assert collect_sorted_rows(open_table().read()) == [(0, 6), (1, 6)]
    assert (
        len({path.rsplit("/", 1)[0] for path in open_table().read().inputFiles()}) <= 3
    )
    for label in "eef":
        open_table().compact()
        open_table().upsert(increments, label)
    assert collect_sorted_rows(open_table().read()) == [(0, 7), (1, 7)]


def test_lookup_prunes_files_and_merge_includes_only_new_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cinelake.sinks.keyed_table._ROWS_PER_BUCKET", 25)
    target = KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, n bigint",
        ["id"],
        add_up,
        fold_every=1,
        index=["id"],
    )
    target.seed(spark.range(1000).withColumn("n", F.col("id")))
    for key in range(4):
        target.upsert(
            spark.range(key, key + 1).withColumn("n", F.lit(10).cast("bigint")),
            str(key),
        )
    actual = target.rows_for(spark.createDataFrame([(1,)], "id int"))
    assert (
        collect_sorted_rows(actual) == [(1, 11)]
        and len(actual.inputFiles()) <= len(target.seeded_rows().inputFiles()) / 8
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "folds" / "000003"), recursiveFileLookup=True)
    ) == [(2, 10)]
    assert collect_sorted_rows(target.changed_rows()) == [(key, 10) for key in range(4)]


def test_committed_offsets_never_decrease(spark, tmp_path):
    saved_offsets = [
        ("g", "t-0", "0100"),
        ("g", "t-1", "oops"),
        ("g", "t-2", "006"),
        ("g", "owner", "x"),
        ("h", "t-1", "1"),
    ]
    ledger = OffsetLedger(spark, str(tmp_path)).seed(
        spark.createDataFrame(saved_offsets, SAVED_OFFSET_SCHEMA)
    )
    for label, offset in {"a": 5, "b": 2}.items():
        tombstones = [
            ("t", partition, offset, START_TIME, None, None) for partition in range(4)
        ]
        ledger.advance(
            spark.createDataFrame(tombstones, CDC_MESSAGE_SCHEMA), label, "g"
        )
    assert collect_sorted_rows(ledger.read()) == [
        ("g", "owner", "x"),
        ("g", "t-0", "0100"),
        ("g", "t-1", "6"),
        ("g", "t-2", "6"),
        ("g", "t-3", "6"),
        ("h", "t-1", "1"),
    ]
    assert collect_sorted_rows(ledger.initial()) == sorted(saved_offsets)


def test_write_dataset_appends_unless_overwrite_is_set(spark, tmp_path):
    df = spark.createDataFrame([("review", 1)], "scope string, n int")
    write_dataset(df, str(tmp_path), ["scope"])
    assert (
        collect_sorted_rows(write_dataset(df, str(tmp_path), ["scope"]))
        == [("review", 1)] * 2
    )
    assert collect_sorted_rows(
        write_dataset(df, str(tmp_path), ["scope"], overwrite=True)
    ) == [("review", 1)]


def test_kafka_records_are_normalized_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = spark.createDataFrame([(b"k", b"\xff", "t", 1, 2, START_TIME)], schema)
    messages = kafka.normalize_kafka_records(records, text_values=True)
    assert messages.dtypes == spark.createDataFrame([], CDC_MESSAGE_SCHEMA).dtypes
    assert collect_sorted_rows(messages.drop("msg_time")) == [
        ("t", 1, 2, "k", "\ufffd")
    ]
    assert (
        kafka.normalize_kafka_records(records, text_values=False).first().msg_value
        == b"\xff"
    )


def test_kafka_partitions_without_valid_saved_offsets_start_at_earliest(spark):
    saved_offsets = spark.createDataFrame(
        [("g", "a-b-0", "7"), ("g", "a-b-1", "x"), ("h", "a-b-2", "9")],
        SAVED_OFFSET_SCHEMA,
    )
    starting_offsets = kafka.build_starting_offsets(saved_offsets, "g", {"a-b": 3})
    assert json.loads(starting_offsets) == {
        "a-b": {"0": 7, "1": kafka.EARLIEST_OFFSET, "2": kafka.EARLIEST_OFFSET}
    }
    options = kafka.build_reader_options(
        "broker:9092", ["a-b", "c"], starting_offsets, tasks=4, messages_per_batch=600
    )
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("a-b,c", "600")
