"""Timestamp parsing and UTC calendar periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from snapfold.functions import as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Timestamp formats for writing JSON; Spark's defaults drop the microseconds.
JSON_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_ISO_INSTANT = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"


def instant(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset, returning null for any other input.

    A plain cast would also accept dates, padded strings and timestamps without an offset.
    """
    text = as_column(text)
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of the given length between the epoch and ``time``."""
    return floor(unix_seconds(time) / period_seconds)


def utc_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_number(time, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(time, SECONDS_PER_DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return trunc(utc_date(time), "week")


def utc_month(time: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(time), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / (
        MICROS_PER_SECOND * SECONDS_PER_HOUR
    )
