"""UTC calendar arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    format_string,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from tickfold.functions.values import floor_div

# Durations, in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def bucket_index(timestamp: Column | str, width: int | Column) -> Column:
    """Return the index of the epoch-aligned bucket of ``width`` containing ``timestamp``."""
    return floor_div(unix_micros(timestamp), width)


def bucket_offset(timestamp: Column | str, width: int | Column) -> Column:
    """Return the offset of ``timestamp`` within its epoch-aligned bucket, in microseconds."""
    return pmod(unix_micros(timestamp), lit(width))


def bucket_start(timestamp: Column | str, width: int | Column) -> Column:
    """Return the start of the epoch-aligned bucket containing ``timestamp``."""
    return add_microseconds(timestamp, -bucket_offset(timestamp, width))


def add_microseconds(timestamp: Column | str, duration: int | Column) -> Column:
    """Add ``duration`` microseconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + duration)


def elapsed_microseconds(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return floor_div(bucket_offset(timestamp, DAY), HOUR).cast("int")


def utc_minute(timestamp: Column | str) -> Column:
    """Return the minute of the UTC hour, 0 to 59."""
    return floor_div(bucket_offset(timestamp, HOUR), MINUTE).cast("int")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, with microseconds and without an offset."""
    formatted = format_string(
        "%sT%02d:%02d:%02d.%06d",
        utc_date(timestamp).cast("string"),
        utc_hour(timestamp),
        utc_minute(timestamp),
        floor_div(bucket_offset(timestamp, MINUTE), SECOND),
        bucket_offset(timestamp, SECOND),
    )
    return when(isnotnull(timestamp), formatted)
