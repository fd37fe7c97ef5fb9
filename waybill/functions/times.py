"""Time arithmetic on epoch milliseconds, so results are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Metrics cover one WINDOW. Features cover LOOKBACK and are refreshed every WINDOW.
# A window closes once event time has passed its end by WATERMARK_DELAY.
WINDOW = timedelta(minutes=5)
LOOKBACK = timedelta(minutes=15)
WATERMARK_DELAY = timedelta(seconds=30)


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{duration.days} days {to_millis(duration % DAY)} milliseconds"


def to_window_index(timestamp: Column | str, size: timedelta = WINDOW) -> Column:
    """Return the index of the epoch-aligned window containing ``timestamp``."""
    return F.floor(F.unix_millis(timestamp) / to_millis(size))


def window_index_to_start(window_index: Column, size: timedelta = WINDOW) -> Column:
    """Return the start timestamp of the window with the given index."""
    return F.timestamp_millis(window_index * to_millis(size))


def window_start(timestamp: Column | str, size: timedelta = WINDOW) -> Column:
    """Return the start of the epoch-aligned window containing ``timestamp``."""
    return window_index_to_start(to_window_index(timestamp, size), size)


def window_end(timestamp: Column | str, size: timedelta = WINDOW) -> Column:
    """Return the exclusive end of the epoch-aligned window containing ``timestamp``."""
    return window_index_to_start(to_window_index(timestamp, size) + 1, size)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(to_window_index(timestamp, DAY).cast("int"))


def is_in_date_range(
    time_col: str, first_day: date | None, last_day: date | None
) -> Column:
    """Check ``time_col`` against optional inclusive UTC dates. Allows Parquet filter pushdown."""
    in_range = F.lit(True)
    if first_day:
        in_range &= F.col(time_col) >= datetime.combine(
            first_day, datetime.min.time(), UTC
        )
    if last_day:
        in_range &= F.col(time_col) < datetime.combine(
            last_day + DAY, datetime.min.time(), UTC
        )
    return in_range


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day of ``timestamp``, from 0 to 23."""
    return F.pmod(to_window_index(timestamp, HOUR), F.lit(24)).cast("int")


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by exactly ``offset``, regardless of daylight saving transitions."""
    return F.timestamp_millis(F.unix_millis(timestamp) + to_millis(offset))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_millis(end) - F.unix_millis(start)
