"""Helpers for running streaming queries in micro-batches."""

import threading
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cinelake.workspace import discarding_intermediates

# The first foreachBatch call in a process starts the Py4J callback server, and that startup is not thread-safe.
_first_callback_lock = threading.Lock()


def run_stream(
    writer: DataStreamWriter, checkpoint_dir: str, every_seconds: float | None = None
) -> None:
    """Run a streaming query from ``checkpoint_dir`` and block until it terminates.

    By default the query stops after processing the available data. With ``every_seconds`` it triggers at that interval
    until it is stopped or the process is interrupted, both of which count as a normal shutdown.
    """
    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        # Poll in Python instead of blocking in a JVM call so that interrupts are handled cleanly.
        while every_seconds is not None and query.isActive:
            time.sleep(0.5)
        query.awaitTermination()
    except KeyboardInterrupt:
        if every_seconds is None:
            raise
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    every_seconds: float | None = None,
) -> None:
    """Call ``process_batch(batch, label)`` for each micro-batch. The batch is committed only after the call returns.

    A batch retried after a failure has the same rows and label, and labels are unique across batches and streams.
    Sinks rely on this to write each batch exactly once.
    """

    def process_with_label(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with discarding_intermediates(batch.sparkSession):
            process_batch(batch, f"{query_id}-{batch_id:010d}")

    with _first_callback_lock:
        writer = stream.writeStream.outputMode("update").foreachBatch(
            process_with_label
        )
    run_stream(writer, checkpoint_dir, every_seconds)


def parse_batch_id(label: str) -> int:
    """Extract the zero-based batch ID from a batch label."""
    return int(label.rpartition("-")[2])


def write_stream_to_parquet(
    stream: DataFrame, path: str, every_seconds: float | None = None
) -> DataFrame:
    """Append a stream's rows to Parquet exactly once and return all rows written so far."""
    run_stream(
        stream.writeStream.format("parquet").option("path", f"{path}/rows"),
        f"{path}/progress",
        every_seconds,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{path}/rows")
