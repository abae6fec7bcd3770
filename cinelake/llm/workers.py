"""Helpers for running Python on executors with memory use that scales with the longest text, not partition size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from cinelake.llm.frames import sanitize_text

Built = TypeVar("Built")

# Sized so that the arrays built from one batch of text fit in a core's CPU cache.
_ARROW_BATCH_BYTES = 512 << 10
_READ_BATCH_ROWS = 256
_WRITE_BATCH_ROWS = 2048


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *data: Any
) -> Callable[[], Built]:
    """Broadcast ``data`` and return a getter that lazily evaluates ``factory(*data)`` once per Python worker.

    ``data`` must be plain values of bounded size. Workers reuse broadcast values across tasks, so the object and its
    internal caches are reused too.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_or_create


def batch_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into slices whose total size is at most ``target_size`` plus the size of one element."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def batch_texts(texts: pa.Array) -> list[slice]:
    """Return slices that batch texts by byte size without splitting any text."""
    return batch_by_size(pc.binary_length(texts).to_numpy(), _ARROW_BATCH_BYTES)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def map_text_batches(
    text_col: Column | str, func: Callable[[pa.Array], Sequence], return_type: str
) -> Column:
    """Apply ``func`` to batches of a text column, giving a ``return_type`` column. ``func`` never receives nulls."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(texts[batch]), arrow_type) for batch in batch_texts(texts)]
        )

    return apply_in_batches(sanitize_text(text_col))


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator as tuples, using Arrow for input and output."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _READ_BATCH_ROWS):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _READ_BATCH_ROWS).columns
                    )
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(iter_rows(batches))
        while rows := list(islice(results, _WRITE_BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)
