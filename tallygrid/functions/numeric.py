"""Arithmetic with explicit rules for nulls, overflow and non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnan,
    lit,
    raise_error,
    try_sum,
    when,
)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def checked_sum(value: Column | str) -> Column:
    """Sum the values and raise on 64-bit overflow, even in non-ANSI sessions where integers would wrap around."""
    sum_or_null = try_sum(value)
    overflowed = sum_or_null.isNull() & (count(value) > 0)
    return when(
        overflowed, raise_error("A quantity sum does not fit 64 bits")
    ).otherwise(sum_or_null)


def to_wide_decimal(value: Column) -> Column:
    """Cast to ``decimal(38,0)`` so that squares of large quantities stay exact."""
    return value.cast("decimal(38,0)")


def is_finite(value: Column | str) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < float("inf")


def finite_or_null(column: str) -> Column:
    return when(is_finite(column), col(column))


def is_within_tolerance(left: Column, right: Column, tolerance: float) -> Column:
    """Check whether two values differ by at most ``tolerance``. Null, NaN and infinity match only themselves."""
    return left.eqNullSafe(right) | coalesce(
        F.abs(left - right) <= tolerance, lit(False)
    )


def is_close(left: Column, right: Column, tolerance: float) -> Column:
    """Check whether two values are the same infinity, or finite and within a relative ``tolerance``.

    The tolerance is absolute for magnitudes below 1. Null and NaN never match.
    """
    max_diff = tolerance * greatest(lit(1.0), F.abs(left), F.abs(right))
    within_tolerance = (
        is_finite(left) & is_finite(right) & (F.abs(left - right) <= max_diff)
    )
    return coalesce(within_tolerance | ((left == right) & ~isnan(left)), lit(False))
