"""Strict parsing of input strings. Each parser returns null for invalid input.

Spark's casts alone are too lenient: they accept ``1d`` as a number and ``2025-1-1 08:00`` as a date,
and they interpret a timestamp without a zone in the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    make_interval,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

# Accepted formats for each type.
INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
DOUBLE_PATTERN = r" *[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity)) *"
DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
TIMESTAMP_PATTERN = rf"{DAY_PATTERN}[T ]{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE})?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Anchoring with ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits, allowing a sign and surrounding spaces."""
    return when(matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation, ``nan``, ``inf`` or ``infinity``, allowing a sign and surrounding spaces."""
    # A signed "nan" is the only valid format that the cast does not support.
    return when(
        matches(text, DOUBLE_PATTERN),
        coalesce(text.try_cast("double"), lit(float("nan"))),
    )


def parse_day(text: Column) -> Column:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    return when(matches(text, DAY_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with at least second precision, assuming UTC if it has no offset."""

    def parse_as_utc(naive_text: Column) -> Column:
        return concat(naive_text, lit("Z")).try_cast("timestamp")

    # Apply offsets manually because the cast only supports offsets of up to 18 hours.
    sign = substring(text, -6, 1)
    hours, minutes = (
        concat(sign, substring(text, start, 2)).try_cast("int") for start in (-5, -2)
    )
    offset_adjusted = parse_as_utc(left(text, length(text) - 6)) - make_interval(
        hours=hours, mins=minutes
    )
    return (
        when(~matches(text, TIMESTAMP_PATTERN), None)
        .when(text.endswith("Z"), text.try_cast("timestamp"))
        .when(sign.isin("+", "-"), offset_adjusted)
        .otherwise(parse_as_utc(text))
    )


_PARSERS = {
    LongType(): parse_integer,
    DoubleType(): parse_double,
    DateType(): parse_day,
    TimestampType(): parse_timestamp,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning it unchanged for ``StringType``."""
    return text if data_type == StringType() else _PARSERS[data_type](text)
