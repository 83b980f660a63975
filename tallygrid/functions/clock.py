"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def date_literal(day: date) -> Column:
    """Return a date literal. ``lit(day)`` converts through Java's legacy calendar, which corrupts early dates."""
    return lit(day.isoformat()).cast("date")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the timestamp's bucket index, counting buckets of ``bucket_seconds`` from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def seconds_since_midnight(timestamp: Column | str, day: Column | str) -> Column:
    """Return whole seconds from 00:00 UTC on ``day`` to ``timestamp``; negative if the timestamp is earlier."""
    return unix_seconds(timestamp) - unix_date(day).cast("bigint") * SECONDS_PER_DAY


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def start_of_week(day: Column | str) -> Column:
    return date_sub(day, weekday(day))


def is_known_as_of(timestamp_col: str, day: date) -> Column:
    """Check whether a row existed by the end of ``day`` in UTC. Always true for a null timestamp."""
    return col(timestamp_col).isNull() | (utc_day(timestamp_col) <= date_literal(day))
