"""Queries that analyse garbage collection (GC) events in a cluster's JVM logs."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.gc_logs import (
    SLOW_THRESHOLD_SECONDS,
    parse_gc_events,
    max_gc_time,
    estimate_pause_percentiles,
    scan_gc_logs,
)
from cinelake.sources.tables import read_table


def extract_gc_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract GC timings from the logs, with their file paths and line numbers."""
    return parse_gc_events(read_table(spark, data_dir, "text_files"))


def job_gc_log_scan(
    spark: SparkSession, data_dir: str, threshold: float = SLOW_THRESHOLD_SECONDS
) -> DataFrame:
    """Extract GC timings from the logs and flag slow events."""
    return scan_gc_logs(read_table(spark, data_dir, "text_files"), threshold)


def flag_slow_gc(
    spark: SparkSession, data_dir: str, threshold: float = SLOW_THRESHOLD_SECONDS
) -> DataFrame:
    """Return the maximum of each GC event's user, sys and real times, and whether it exceeds ``threshold``."""
    events = job_gc_log_scan(spark, data_dir, threshold)
    return events.select(
        "path", "line", "occurrence", max_gc_time().alias("longest_s"), "is_slow"
    )


def approx_gc_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of GC pause time for each process type."""
    return estimate_pause_percentiles(job_gc_log_scan(spark, data_dir))
