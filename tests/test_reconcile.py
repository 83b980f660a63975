"""Tests for reconciling two builds of the revenue table. The corrupted rows are synthetic."""

from datetime import date

import pytest

from tallygrid.audits.reconcile import find_mismatches
from tallygrid.schemas import REPORT_SCHEMA
from tests.plans import count_shuffled_rows
from tests.rows import make_df, jan, collect_tuples


def make_zero_sales_rows(sku: str | None, days: list) -> list[tuple]:
    return [(sku, day, 2.5, 0, 0.0) for day in days]


def test_days_with_identical_values_are_not_shuffled_individually(spark):
    zero_sales_days = [jan(day) for day in range(2, 32)]
    rows = [
        row
        for sku in map(str, range(100))
        for row in [
            (sku, jan(1), 2.5, 4, 10.0),
            *make_zero_sales_rows(sku, zero_sales_days),
        ]
    ]
    report_df = make_df(spark, rows, REPORT_SCHEMA)
    mismatches = []
    assert (
        0
        < count_shuffled_rows(
            spark,
            lambda: mismatches.extend(
                collect_tuples(find_mismatches(report_df, report_df))
            ),
        )
        < len(rows) / 4
    )
    assert mismatches == []


@pytest.mark.parametrize("sku", ["1", None])
def test_identical_values_on_other_days_do_not_mask_mismatches(
    spark, many_partitions, sku
):
    leap_day = date(2024, 2, 29)
    february = date(2025, 2, 1)
    next_year = date(2026, 1, 31)
    left_df = make_df(
        spark,
        make_zero_sales_rows(
            sku,
            [None, leap_day, jan(1), jan(2), jan(2), jan(3), jan(9), jan(9), jan(31)],
        ),
        REPORT_SCHEMA,
    )
    right_df = make_df(
        spark,
        make_zero_sales_rows(
            sku, [leap_day, jan(2), jan(3), jan(3), jan(9), jan(9), february, next_year]
        ),
        REPORT_SCHEMA,
    )
    assert collect_tuples(find_mismatches(left_df, right_df)) == [
        (sku, None, 1, 0, "only_left"),
        (sku, jan(1), 1, 0, "only_left"),
        (sku, jan(2), 2, 1, "row_count"),
        (sku, jan(3), 1, 2, "row_count"),
        (sku, jan(31), 1, 0, "only_left"),
        (sku, february, 0, 1, "only_right"),
        (sku, next_year, 0, 1, "only_right"),
    ]


def test_string_dates_are_compared_as_strings(spark):
    schema = "sku_id string, date_id string, price double, sales bigint, revenue double"
    left_df, right_df = (
        make_df(spark, make_zero_sales_rows("1", ["someday", day]), schema)
        for day in ("2025-01-01", "2025-1-1")
    )
    assert collect_tuples(find_mismatches(left_df, right_df)) == [
        ("1", "2025-01-01", 1, 0, "only_left"),
        ("1", "2025-1-1", 0, 1, "only_right"),
    ]
