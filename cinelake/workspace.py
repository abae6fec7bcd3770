"""Utilities for materializing intermediate results on shared storage and improving parallelism."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cinelake.folders import Folder, escape_glob
from cinelake.session import is_local_mode

# Spark's approximate minimum file split size, and the smallest input that justifies the overhead of a task.
_SPLIT_BYTES = 8 << 20
_MIN_TASK_BYTES = 128 << 10
_UNKNOWN_BYTES = 1 << 62

_intermediate_paths: ContextVar[list[str] | None] = ContextVar(
    "intermediates", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. A single-process session without one gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="cinelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it also gives Spark accurate size
    statistics for choosing between broadcast and shuffle joins, and supports column pruning.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, prefix)
    if (tracked_paths := _intermediate_paths.get()) is not None:
        tracked_paths.append(path)
    # Dictionary encoding can shrink the files 1000x, causing Spark to underestimate the size of a large table.
    df.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="snappy"
    )
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_partitioned(
    df: DataFrame, partition_col: str, prefix: str
) -> DataFrame:
    """Like :func:`materialize`, but partitioned by ``partition_col`` to enable partition pruning."""
    path = new_temp_path(df.sparkSession, prefix)
    if (tracked_paths := _intermediate_paths.get()) is not None:
        tracked_paths.append(path)
    df.write.option("parquet.enable.dictionary", "false").parquet(
        path, partitionBy=partition_col, compression="snappy"
    )
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate results that :func:`materialize` wrote inside this block.

    Results must be written or collected before the block exits.
    """
    tracked_paths: list[str] = []
    token = _intermediate_paths.set(tracked_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in tracked_paths:
            Folder(spark, path).remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def materialize_shuffles(df: DataFrame) -> DataFrame:
    """Eagerly run the shuffles in the plan of ``df`` so that later queries on the result reuse their output.

    Spark only reuses a shuffle across queries if they share its RDD. Nothing extra is stored, and lost shuffle output
    is recomputed. Select and filter first, since later operations are not pushed down to the scan.
    """
    spark, jdf = df.sparkSession, df._jdf
    shared_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(shared_jdf, spark)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a scan of few files across the available cores before expensive per-row processing.

    Input with enough files or bytes to saturate the cluster is returned unchanged, so large tables never incur
    this shuffle.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if size_bytes >= num_cores * _SPLIT_BYTES or num_partitions <= max(
        1, len(df.inputFiles())
    ):
        return df
    return df.repartition(num_partitions)


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count from the source file sizes and ``bytes_per_task``, with at least one task per core."""
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    num_tasks = -(
        -sum(size for size in sizes if size < _UNKNOWN_BYTES) // bytes_per_task
    )
    return max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all to finish and raise the first failure, if any."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
