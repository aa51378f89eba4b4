"""Parsers that convert the exchange's wire-format strings to typed values.

Spark's casts accept more than the wire format does ("NaN", "1d" and "0x1p3" as doubles, "2026"
or "12:30" as timestamps), so each parser validates the text first. Missing, malformed and
out-of-range values become null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    timestamp_seconds,
    unix_micros,
    when,
)

from tickfold.functions.times import SECOND
from tickfold.functions.values import is_finite

_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,3})?\z"
_ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d"
_ISO_SECONDS = r":\d\d(?:\.\d++)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Supported timestamp range in epoch seconds: 0001-01-01 up to, but excluding, 10000-01-01.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a decimal string with an optional exponent, rounding half up to ``decimal_type``."""
    return when(text.rlike(_DECIMAL), text.try_cast(decimal_type))


def read_double(text: Column) -> Column:
    """Parse a decimal string with an optional exponent as a finite double."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & is_finite(value), value)


def read_integer(text: Column) -> Column:
    """Parse an integer string as a bigint; "1800.5" becomes null instead of being truncated."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def read_boolean(text: Column) -> Column:
    """Parse the JSON literals ``true`` and ``false``."""
    return when(text.isin("true", "false"), text == "true")


def read_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset."""
    seconds_pattern = rf"\A{_ISO_DATE}{_ISO_TIME}{_ISO_SECONDS}"
    minutes_pattern = rf"\A{_ISO_DATE}{_ISO_TIME}"
    normalized = (
        when(text.rlike(rf"{seconds_pattern}{_ISO_OFFSET}\z"), text)
        .when(text.rlike(rf"{seconds_pattern}\z"), concat(text, lit("Z")))
        .when(
            text.rlike(rf"{minutes_pattern}{_ISO_OFFSET}\z"),
            regexp_replace(text, minutes_pattern, "$0:00"),
        )
        .when(text.rlike(rf"{minutes_pattern}\z"), concat(text, lit(":00Z")))
        .when(text.rlike(rf"\A{_ISO_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    timestamp = normalized.try_cast("timestamp")
    in_range = unix_micros(timestamp).between(
        _MIN_EPOCH_SECONDS * SECOND, _MAX_EPOCH_SECONDS_EXCLUSIVE * SECOND - 1
    )
    return when(in_range, timestamp)


def read_epoch_seconds(text: Column) -> Column:
    """Parse integer epoch seconds as a timestamp."""
    seconds = read_integer(text)
    return timestamp_seconds(
        when(
            seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS_EXCLUSIVE - 1),
            seconds,
        )
    )


def parse_as_type(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the SQL type named by ``data_type``."""
    if data_type == "string":
        return text
    if data_type.startswith("decimal"):
        return parse_decimal(text, data_type)
    parsers = {
        "double": read_double,
        "bigint": read_integer,
        "boolean": read_boolean,
        "timestamp": read_timestamp,
    }
    return parsers[data_type](text)
