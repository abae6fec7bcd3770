"""An append-only Parquet log with idempotent batch writes."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.folders import Folder, escape_glob

_BUCKET_COLUMN = "bucket"


class BatchLog:
    """A single-writer log of batches stored under ``<path>/<label>/<attempt>``.

    A batch is committed once Spark writes its ``_SUCCESS`` marker. Output from failed attempts is never read, and
    each retry writes to a new folder, so nothing has to be deleted or overwritten.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def __contains__(self, label: str) -> bool:
        return bool(self._complete(label))

    def labels(self) -> list[str]:
        """Return the sorted labels of all committed batches."""
        return sorted(self._complete())

    def append(
        self,
        df: DataFrame,
        label: str,
        index_columns: Sequence[str] = (),
        num_buckets: int = 1,
    ) -> None:
        """Write a batch unless one with the same label is already committed.

        If ``index_columns`` is set, rows are hash-partitioned into ``num_buckets`` folders for :meth:`read_matching`.
        """
        if label in self:
            return
        writer = df.write
        if index_columns:
            bucketed_df = df.withColumn(
                _BUCKET_COLUMN, _bucket_name(index_columns, num_buckets)
            ).hint("rebalance", _BUCKET_COLUMN)
            writer = bucketed_df.write.partitionBy(_BUCKET_COLUMN)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self._folder.path}/{label}/{uuid.uuid4().hex}")

    def read(self, label: str | None = None) -> DataFrame:
        """Read one committed batch, or all of them if ``label`` is omitted."""
        return self._scan(list(self._complete(label).values()))

    def read_matching(self, label: str, lookup_df: DataFrame) -> DataFrame:
        """Read only the buckets of a batch that may contain the index values in ``lookup_df``."""
        if not (attempt_path := self._complete(label).get(label)):
            return self._scan([])
        if not (
            bucket_folders := Folder(self._spark, attempt_path).find(
                f"{_BUCKET_COLUMN}=*"
            )
        ):
            return self._scan([attempt_path])
        num_buckets = int(bucket_folders[0].rpartition("-")[2])
        bucket_names = (
            lookup_df.select(_bucket_name(lookup_df.columns, num_buckets))
            .distinct()
            .collect()
        )
        matching_folders = {f"{_BUCKET_COLUMN}={name}" for (name,) in bucket_names}
        return self._scan(
            [
                f"{attempt_path}/{folder}"
                for folder in bucket_folders
                if folder in matching_folders
            ]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return (
                self._spark.range(0)
                .select(F.inline(F.lit(None).cast(f"array<struct<{self._schema}>>")))
                .limit(0)
            )
        return self._spark.read.schema(self._schema).parquet(
            *map(escape_glob, paths), recursiveFileLookup=True
        )

    def _complete(self, label: str | None = None) -> dict[str, str]:
        success_markers = self._folder.find(
            f"{escape_glob(label) if label else '*'}/*/_SUCCESS"
        )
        attempts = (marker.split("/") for marker in success_markers)
        return {
            batch_label: f"{self._folder.path}/{batch_label}/{attempt_id}"
            for batch_label, attempt_id, _ in attempts
        }


def _bucket_name(index_columns: Sequence[str], num_buckets: int) -> Column:
    return F.concat_ws(
        "-of-",
        F.pmod(F.xxhash64(*index_columns), F.lit(num_buckets)),
        F.lit(num_buckets),
    )
