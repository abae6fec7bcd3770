"""Readers for Parquet tables in a data directory. Each table is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cinelake.folders import escape_glob
from cinelake.schemas import REPLICATED_TABLES, TABLE_SCHEMAS

FILES_PER_BATCH = 1000

_MAX_FILE_AGE = "365000d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def read_replicated_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the six replicated tables into a dict keyed by table name."""
    return {
        spec.name: read_table(spark, data_dir, spec.name) for spec in REPLICATED_TABLES
    }


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that picks up every new file, with a limit on files per micro-batch."""
    # By default Spark skips files more than a week older than the newest, which can exclude copied or restored files.
    return spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=files_per_batch or FILES_PER_BATCH
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory tree. Files must be complete when they are added."""
    reader = (
        build_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    # The streaming file source accepts a single file only through a glob pattern.
    parent, slash, name = escape_glob(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")
