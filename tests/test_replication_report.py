"""Test the per-row replication report, built in a single pass over the written tables. All rows are synthetic."""

from datetime import datetime

import pytest

from cinelake.plans.replication import job_cdc_replication
from cinelake.schemas import REPLICATED_TABLES, SAVED_OFFSET_SCHEMA
from cinelake.sources.tables import table_path
from tests.builders import make_cdc_event, make_cdc_messages, table
from tests.support import recorded_stages, collect_sorted_rows

STORED_ROWS = {
    "movie_essay": [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")],
    "doulist": [(2, None), (3, "e")],
}
CHANGES = [("movie_essay", 2, None), ("movie_essay", 3, "f"), ("film_critics", 1, "g")]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    for spec in REPLICATED_TABLES:
        stored_rows = [
            {"id": key, "movieid": movie}
            for key, movie in STORED_ROWS.get(spec.name, [])
        ]
        table(spark, spec, stored_rows).write.parquet(table_path(tables_dir, spec.name))
    messages = make_cdc_messages(
        spark,
        [
            make_cdc_event(name, {"id": key, "movieid": movie})
            for name, key, movie in CHANGES
        ],
    )
    messages.union(messages).write.parquet(table_path(tables_dir, "cdc_messages"))
    spark.createDataFrame([], SAVED_OFFSET_SCHEMA).write.parquet(
        table_path(tables_dir, "saved_offsets")
    )
    return job_cdc_replication(spark, tables_dir)


def test_each_stored_and_changed_row_is_read_once(spark, report):
    with recorded_stages(spark) as stages:
        collect_sorted_rows(report, *report.columns)
    assert sum(stage.inputRecords() for stage in stages) == sum(
        map(len, STORED_ROWS.values())
    ) + len(CHANGES)


def test_preserves_null_and_duplicate_ids_and_replaces_whole_row_on_update(report):
    load_time = datetime(2024, 3, 10, 2)
    assert collect_sorted_rows(report) == [
        ("doulist", 2, None, None, "kept", None),
        ("doulist", 3, "e", None, "kept", None),
        ("film_critics", 1, "g", load_time, "added", 2),
        ("movie_essay", None, "d", None, "kept", None),
        ("movie_essay", 1, "a", None, "kept", None),
        ("movie_essay", 1, "b", None, "kept", None),
        ("movie_essay", 2, None, load_time, "replaced", 0),
        ("movie_essay", 2, None, load_time, "replaced", 0),
        ("movie_essay", 3, "f", load_time, "added", 1),
    ]
