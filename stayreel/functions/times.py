"""Helpers for timezone-naive timestamps and durations. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    unix_timestamp,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

# The last second of 2099. Larger epoch values are assumed to be in milliseconds or otherwise invalid.
MAX_PLAUSIBLE_EPOCH = 4_102_444_799

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9][0-9]?-[0-9][0-9]? [0-9][0-9]?:[0-9][0-9]?:[0-9][0-9]?\z"
)


def parse_time_sql(column: str) -> str:
    """Return the Spark SQL expression behind :func:`parse_time`, for use in catalog view definitions."""
    return f"CASE WHEN {column} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({column} AS TIMESTAMP_NTZ) END"


def parse_time(column: str) -> Column:
    """Parse a valid ``yyyy-M-d H:m:s`` timestamp. A plain cast would also accept bare dates, fractions and year 0."""
    return expr(parse_time_sql(column))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timezone-naive timestamp to seconds since 1970-01-01 00:00:00, negative for earlier times."""
    return unix_timestamp(timestamp)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to microseconds since 1970-01-01 00:00:00, negative for earlier times."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(19, 6)") * 1_000_000).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, both timezone-naive timestamps."""
    return epoch_seconds(end) - epoch_seconds(start)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp. Indices increase with time."""
    return floor(epoch_seconds(timestamp) / bucket_seconds)


def rounded_days(seconds: Column, count: Column | int = 1) -> Column:
    """Convert ``seconds / count`` to days, rounded half up to one decimal place.

    Rounding uses integer arithmetic, so an exact tie such as 0.15 days always rounds up.
    """
    divisor = lit(SECONDS_PER_DAY // 10).cast("long") * count
    return call_function("div", 2 * seconds + divisor, 2 * divisor) / 10


def is_plausible_epoch(epoch_col: str) -> Column:
    """Check that a column of epoch seconds falls after the start of 1970 and before 2100."""
    return col(epoch_col).between(1, MAX_PLAUSIBLE_EPOCH)


def utc_year(epoch_col: str) -> Column:
    """Extract the UTC year from a column of plausible epoch seconds."""
    return year(
        date_from_unix_date(floor(col(epoch_col) / SECONDS_PER_DAY).cast("int"))
    )
