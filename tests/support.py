"""Helpers for collecting Spark results and comparing them with reference implementations."""

import io
import itertools
import json
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest


def run_sql(data_dir, query) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(query).to_arrow_table()


def sql_to_pandas(data_dir, query) -> pd.DataFrame:
    return run_sql(data_dir, query).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic sort order, with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )


def evaluate_column_function(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results as a list."""
    input_df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in input_df.select(column_fn(input_df.value)).collect()]


@contextmanager
def crash_after(monkeypatch, target, method_name, calls=1):
    """Inject a crash after a method completes `calls` times, and assert that the block raises it."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def crashing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise OSError("simulated crash")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(target, method_name, crashing_wrapper)
        yield


def exact_page_rank(nodes, edges, damping=0.85):
    """Compute PageRank, normalized to a mean of 1, by solving the linear system directly."""
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(coefficients, np.full(len(node_index), 1 - damping)),
        )
    )


def brute_force_components(nodes, edges):
    """Return (node, smallest node in its connected component, component size) for each node."""
    component_by_node = {node: {node} for node in nodes}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def get_physical_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_shuffle_write_bytes(df):
    """Return the total shuffle bytes written when the DataFrame was collected."""
    bytes_by_node = {}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "ReusedExchange":
            stack.append(node.child())
        elif node.id() not in bytes_by_node:
            bytes_by_node[node.id()] = (
                node.longMetric("shuffleBytesWritten").value()
                if node.nodeName() == "Exchange"
                else 0
            )
            stack.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
    return sum(bytes_by_node.values())


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with metrics for each Spark stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    executed_stages = (
        info
        for info in map(tracker.getStageInfo, sorted(stage_ids))
        if info and info.numCompletedTasks
    )
    stages.extend(
        status_store.lastStageAttempt(info.stageId) for info in executed_stages
    )


def compute_roc_auc(is_positive, scores):
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame and DuckDB query have the same columns, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _layout(actual) == _layout(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def _layout(table):
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _sorted_rows(table):
    columns = [
        (
            [value and json.loads(value) for value in column.to_pylist()]
            if name.endswith("_json")
            else column.to_pylist()
        )
        for name, column in zip(table.column_names, table.columns)
    ]
    return sorted(
        zip(*columns),
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
