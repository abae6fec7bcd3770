"""SparkSession configuration for cinelake jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results do not depend on these settings; they make the jobs faster and their output easier to read.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this keeps the column statistics needed for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One replication batch generates more classes than the default codegen cache holds, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "cinelake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM and share its disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
