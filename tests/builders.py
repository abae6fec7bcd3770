"""Test data builders. All messages, reviews and accounts are synthetic."""

import json
import os
import random
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cinelake.operators.reviews import CRAWLER_FORMAT
from cinelake.schemas import (
    CDC_MESSAGE_SCHEMA,
    REPLICATED_TABLES,
    REVIEW_MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
)
from cinelake.sources.tables import stream_parquet, table_path

START_TIME = datetime(2024, 3, 9, 15, tzinfo=UTC)
URL = CRAWLER_FORMAT.url_prefix
END = CRAWLER_FORMAT.delimiter


def timestamp_at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def make_cdc_event(table_name, payload, database="films", kind="Value"):
    return json.dumps(
        {
            "schema": {"name": f"server.{database}.{table_name}.{kind}"},
            "payload": payload,
        }
    )


def make_cdc_messages(spark, values, topic="topic"):
    rows = [
        (topic, 0, offset, timestamp_at(offset), None, value)
        for offset, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, CDC_MESSAGE_SCHEMA)


def make_review_frame(
    movieid, reviewid, body="a body that is long enough to pass the limit on length"
):
    return f"\x02file/job20001/reviews/{movieid}\x00\x01{URL}{reviewid}/:::{body}\n"


def review_messages(spark, values, seconds=None):
    encoded = [value.encode() if isinstance(value, str) else value for value in values]
    rows = [
        (0, i, timestamp_at(seconds[i] if seconds else i), None, value)
        for i, value in enumerate(encoded)
    ]
    return spark.createDataFrame(rows, REVIEW_MESSAGE_SCHEMA)


def table(spark, spec, rows):
    """Build a DataFrame for ``spec`` from dicts. Missing ids are sequential and other missing columns are null."""
    records = [
        tuple({"id": row_id, **row}.get(name) for name in spec.columns)
        for row_id, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(records, spec.ddl)


def make_words_df(spark, *words):
    return spark.createDataFrame([(word,) for word in words], "word string")


def make_texts_df(spark, rows):
    return spark.createDataFrame(rows, "movieid string, text string")


EDGE_CASE_VALUES = {
    "string": [
        *(
            "",
            " ",
            " / / ",
            "a/A/a ",
            " 5",
            "5\n",
            "null",
            "1-2-3",
            "12345\n",
            "１２３４５",
            "𠮷",
            "\uffff",
            "a\x00b",
        ),
        *(
            "0000",
            "9999x",
            "1.%",
            f"{URL}1/",
            f"{URL}12",
            f"x{URL}1/",
            "/subject/x//subject/00012/",
        ),
    ],
    "double": [
        float("nan"),
        float("inf"),
        -1.0,
        -0.0,
        0.0,
        4.999,
        5.0,
        8.0,
        10.0,
        10.1,
    ],
    "int": [-(2**31), -1, 0, 4, 99, 100, 2**31 - 1],
    "date": [date.min, date(1969, 12, 31), date(2024, 2, 29), date.max],
}


def write_edge_case_tables(data_dir, output_dir):
    """Copy all tables, injecting boundary values, nulls and duplicate rows into the replicated ones."""
    rng = random.Random(16)
    specs = {spec.name: spec for spec in REPLICATED_TABLES}
    for name in TABLE_SCHEMAS:
        source_table = pq.read_table(table_path(data_dir, name))
        rows = source_table.to_pylist()
        if name in specs:
            for row in rows:
                for column, dtype in specs[name].columns.items():
                    if dtype in EDGE_CASE_VALUES and rng.random() < 0.1:
                        row[column] = rng.choice(
                            [
                                None,
                                rng.choice(EDGE_CASE_VALUES[dtype]),
                                rng.choice(rows)[column],
                            ]
                        )
            rows += [row | {"id": -row["id"]} for row in rows[1::10]]
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            table_path(output_dir, name),
        )
    return str(output_dir)


def set_file_mtime(path, days):
    os.utime(path, (timestamp_at(days * 86_400).timestamp(),) * 2)


class FileStreamFeeder:
    """Shuffle a table's rows and split them into files that are written to a streaming source directory on demand.

    Each file's modification time is a month earlier than the previous one's, as in an archive restored newest first.
    """

    def __init__(self, spark, data_dir, name, output_dir, files=3):
        source_table = pq.read_table(table_path(data_dir, name))
        shuffled_indices = np.random.default_rng(7).permutation(source_table.num_rows)
        self._waiting = [
            source_table.take(indices)
            for indices in np.array_split(shuffled_indices, files)
        ]
        self._spark = spark
        self._schema = TABLE_SCHEMAS[name]
        self._folder = output_dir / name
        self._folder.mkdir()

    def deliver(self, files=None):
        """Write some or all of the remaining files and return a new stream that reads one file per micro-batch."""
        for _ in range(len(self._waiting) if files is None else files):
            path = self._folder / f"{len(self._waiting)}.parquet"
            pq.write_table(self._waiting.pop(), path)
            set_file_mtime(path, days=30 * len(self._waiting))
        return stream_parquet(
            self._spark, str(self._folder), self._schema, files_per_batch=1
        )
