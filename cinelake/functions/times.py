"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Asia/Shanghai"

# 0001-01-01 and 9999-12-31 as days since the Unix epoch.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896
_MILLIS_PER_DAY = 86_400_000
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def date_from_days(days: Column) -> Column:
    """Convert epoch days to a date, returning null outside the years 1 to 9999."""
    return F.when(days.between(_FIRST_DAY, _LAST_DAY), F.date_from_unix_date(days))


def timestamp_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside the years 1 to 9999."""
    in_range = millis.between(
        _FIRST_DAY * _MILLIS_PER_DAY, (_LAST_DAY + 1) * _MILLIS_PER_DAY - 1
    )
    return F.when(in_range, F.timestamp_millis(millis))


def to_local_timestamp(timestamp: Column | str, tz: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to wall-clock time in ``tz``, as a ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.convert_timezone(
        F.lit("UTC"),
        F.lit(tz),
        F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch),
    )


def local_timestamp_to_millis(local_timestamp: Column, tz: str = LOCAL_ZONE) -> Column:
    """Convert wall-clock time in ``tz`` to epoch milliseconds, rounding down."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    seconds = (
        F.convert_timezone(F.lit(tz), F.lit("UTC"), local_timestamp) - epoch
    ).cast("decimal(18, 6)")
    return F.floor(seconds * 1000).cast("bigint")


def get_load_timestamp(
    load_time: datetime | None = None, tz: str = LOCAL_ZONE
) -> Column:
    """Return the local load time, defaulting to now. Pass a timezone-aware ``load_time`` for reproducible loads."""
    if load_time is not None and load_time.tzinfo is None:
        raise ValueError("load_time needs a time zone")
    return to_local_timestamp(
        F.current_timestamp() if load_time is None else F.lit(load_time), tz
    )


def format_instant(
    timestamp: Column | str, layout: str = _TIMESTAMP_FORMAT, tz: str = "UTC"
) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` or a substring of that pattern, such as ``MM-dd``.

    ``date_format`` would convert through the session time zone and shift times that fall in its DST gap.
    """
    if layout not in _TIMESTAMP_FORMAT:
        raise ValueError(f"layout must be a part of {_TIMESTAMP_FORMAT!r}")
    return F.substring(
        to_local_timestamp(timestamp, tz).cast("string"),
        _TIMESTAMP_FORMAT.index(layout) + 1,
        len(layout),
    )


def floor_to_interval(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its interval. Intervals are aligned to the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * 1_000_000
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
