"""Garbage-collection timings from JVM logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.files import split_file_contents

LOG_SUFFIX = "_gc.log"
SLOW_THRESHOLD_SECONDS = 0.5

_TIMING_PATTERN = r"user=([0-9]+\.[0-9]+) sys=([0-9]+\.[0-9]+), real=([0-9]+\.[0-9]+)"
_TIMING_COLUMNS = ("user_s", "sys_s", "real_s")


def parse_gc_events(files: DataFrame, suffix: str = LOG_SUFFIX) -> DataFrame:
    """Return one row per GC timing in files whose path ends in ``suffix``, with its line and occurrence number."""
    lines = split_file_contents(
        files.filter(F.col("path").endswith(suffix)), containing="user="
    )
    timings = F.regexp_extract_all("piece", F.lit(_TIMING_PATTERN), 0)
    return lines.select(
        "path", "pos", F.posexplode(timings).alias("index", "timing")
    ).select(
        "path",
        (F.col("pos") + 1).alias("line"),
        (F.col("index") + 1).alias("occurrence"),
        *(
            F.regexp_extract("timing", _TIMING_PATTERN, i).cast("double").alias(name)
            for i, name in enumerate(_TIMING_COLUMNS, 1)
        ),
    )


def max_gc_time() -> Column:
    """Return the maximum of an event's user, system and elapsed times, in seconds."""
    return F.greatest(*_TIMING_COLUMNS)


def flag_slow_events(
    events: DataFrame, threshold: float = SLOW_THRESHOLD_SECONDS
) -> DataFrame:
    """Add ``is_slow``, which is true if any of an event's three timings exceeds the threshold."""
    return events.withColumn("is_slow", max_gc_time() > threshold)


def scan_gc_logs(
    files: DataFrame,
    threshold: float = SLOW_THRESHOLD_SECONDS,
    suffix: str = LOG_SUFFIX,
) -> DataFrame:
    """Parse all GC events in a table or folder of logs and flag the slow ones."""
    return flag_slow_events(parse_gc_events(files, suffix), threshold)


def estimate_pause_percentiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 10_000,
    suffix: str = LOG_SUFFIX,
) -> DataFrame:
    """Estimate pause percentiles per role (taken from the log file name), with a rank error of ``1 / accuracy``."""
    file_name = F.substring_index("path", "/", -1)
    role_stats = events.groupBy(
        F.left(file_name, F.length(file_name) - len(suffix)).alias("role")
    ).agg(
        F.count("*").alias("events"),
        F.count_if("is_slow").alias("slow_events"),
        F.max("real_s").alias("max_real_s"),
        F.percentile_approx(
            "real_s", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("pauses"),
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "pauses")
    ).alias("percent", "pause_s")
    return role_stats.select("*", by_percentile).select(
        "role", "percent", "events", "slow_events", "max_real_s", "pause_s"
    )
