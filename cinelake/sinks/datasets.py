"""Writer for plain Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cinelake.folders import escape_glob


def write_dataset(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), overwrite: bool = False
) -> DataFrame:
    """Append to a dataset, or replace it if ``overwrite`` is set, and return the full dataset after the write."""
    df.write.mode("overwrite" if overwrite else "append").partitionBy(
        *partition_by
    ).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(path))
        .select(*df.columns)
    )
