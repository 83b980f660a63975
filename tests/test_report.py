"""Tests for the revenue report's business rules, covering both the DataFrame and SQL implementations."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid import Period, Shop, revenue_report
from tallygrid.operators.dense import build_calendar
from tallygrid.period import JANUARY_2025, merge_periods
from tallygrid.plans.report import scripted_report, with_build_time
from tallygrid.schemas import (
    INGESTIONS_SCHEMA,
    REVENUE_TABLE_SCHEMA,
    INSERT_TIMESTAMP_COL,
)
from tallygrid.sources.tables import conform_to_schema
from tests.plans import physical_plan
from tests.rows import utc_timestamp, ingestions, jan, products, collect_tuples

parametrize_report_builders = pytest.mark.parametrize(
    "build", [revenue_report, scripted_report]
)


def by_hand(
    product_rows: list[tuple], sales_rows: list[tuple], period: Period
) -> Counter:
    latest = {}
    for sku, order_id, quantity, day, timestamp in sales_rows:
        existing = latest.get((sku, order_id, day))
        if existing is None or (
            timestamp is not None and (existing[1] is None or timestamp > existing[1])
        ):
            latest[sku, order_id, day] = quantity, timestamp
    units = Counter()
    for (sku, _, day), (quantity, _) in latest.items():
        if sku is not None:
            units[sku, day] += quantity or 0
    return Counter(
        (
            sku and str(sku),
            day,
            price,
            units[sku, day],
            price and price * units[sku, day],
        )
        for sku, price in product_rows
        for day in period.dates()
    )


skus = st.sampled_from([2, 10, 2**53 + 1, None])
days = st.dates(date(2024, 2, 27), date(2024, 3, 1))
timestamps = st.sampled_from(
    [
        utc_timestamp("2024-03-01 10:00:00"),
        utc_timestamp("2024-03-01 10:00:00.000001"),
        None,
    ]
)
prices = st.none() | st.floats(-10, 1000)
sales = st.tuples(
    skus,
    st.sampled_from(["a", "A", None]),
    st.none() | st.integers(-5, 2**40),
    st.none() | days,
    timestamps,
)


@parametrize_report_builders
@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(skus, prices), min_size=2, max_size=6),
    st.lists(sales, min_size=25, max_size=60),
    days,
)
def test_report_matches_reference_implementation(
    spark, build, product_rows, sales_rows, start
):
    period = Period(start, start + timedelta(days=2))
    report_df = build(
        products(spark, product_rows), ingestions(spark, sales_rows), period
    )
    assert Counter(collect_tuples(report_df)) == by_hand(
        product_rows, sales_rows, period
    )


@parametrize_report_builders
def test_worked_example(spark, build):
    sales_rows = [
        (2, "a", 3, jan(1), utc_timestamp("2025-01-01 10:00")),
        (2, "a", 5, jan(1), utc_timestamp("2025-01-02 10:00")),
        (2, "b", 1, jan(1), utc_timestamp("2025-01-01 11:00")),
        (2, "a", 2, jan(2), utc_timestamp("2025-01-02 12:00")),
        (10, "c", 4, jan(31), utc_timestamp("2025-02-01 00:00")),
        (10, "c", 9, jan(31), utc_timestamp("2025-02-01 00:00")),
        (10, "d", 7, date(2024, 12, 31), None),
        (10, "e", 7, date(2025, 2, 1), None),
        (10, "f", 0, jan(15), utc_timestamp("2025-03-01 00:00")),
        (10, "f", 8, jan(15), utc_timestamp("2025-01-15 00:00")),
        (99, "g", 6, jan(10), None),
        (2, "h", -1, jan(20), None),
    ]
    report_rows = collect_tuples(
        build(
            products(spark, [(2, 9.5), (10, 4.25), (300, 100.0)]),
            ingestions(spark, sales_rows),
            JANUARY_2025,
        )
    )
    assert len(report_rows) == 93
    assert [row for row in report_rows if row[3]] == [
        ("10", jan(31), 4.25, 4, 17.0),
        ("2", jan(1), 9.5, 6, 57.0),
        ("2", jan(2), 9.5, 2, 19.0),
        ("2", jan(20), 9.5, -1, -9.5),
    ]


@parametrize_report_builders
def test_empty_inputs_and_reversed_periods(spark, build):
    products_df = products(spark, [(1, 2.0)])
    empty_sales_df = ingestions(spark, [])
    assert collect_tuples(
        build(products_df, empty_sales_df, Period(jan(5), jan(5)))
    ) == [("1", jan(5), 2.0, 0, 0.0)]
    assert (
        collect_tuples(build(products_df, empty_sales_df, Period(jan(5), jan(4)))) == []
    )
    assert (
        collect_tuples(build(products(spark, []), empty_sales_df, JANUARY_2025)) == []
    )


@parametrize_report_builders
@pytest.mark.parametrize("ansi", [True, False])
def test_sum_raises_on_bigint_overflow(spark, configure, build, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    sales_df = ingestions(
        spark, [(1, order_id, 2**62, jan(1), None) for order_id in "ab"]
    )
    with pytest.raises(Exception, match="does not fit 64 bits"):
        build(products(spark, [(1, 1.0)]), sales_df, JANUARY_2025).collect()


@parametrize_report_builders
def test_deduplication_breaks_ties_by_max_quantity_without_ingest_seq(spark, build):
    sales_df = ingestions(
        spark, [(1, "a", quantity, jan(1), None) for quantity in (2, 7, None, 4)]
    ).drop("ingest_seq")
    report_df = build(
        products(spark, [(1, 1.0)]),
        conform_to_schema(sales_df, INGESTIONS_SCHEMA, "sales"),
        Period(jan(1), jan(1)),
    )
    assert collect_tuples(report_df.select("sales")) == [(7,)]


@parametrize_report_builders
def test_plan_pushes_down_filters_and_avoids_shuffle_after_explode(
    spark, small_shop, configure, build
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    shop = Shop(spark, small_shop)
    plan = physical_plan(build(shop.products, shop.ingestions, JANUARY_2025))
    assert (
        "GreaterThanOrEqual(orderdate_utc,2025-01-01), LessThanOrEqual(orderdate_utc,2025-01-31)"
        in plan
    )
    assert "ReadSchema: struct<sku_id:bigint,price:double>" in plan
    assert plan.index("Generate explode") < plan.index("Exchange")
    assert not any(
        node in plan
        for node in ("Python", "CartesianProduct", "NestedLoop", "SinglePartition")
    )


def test_with_build_time_appends_constant_timestamp_column(spark):
    report_df = revenue_report(
        products(spark, [(1, 1.0), (2, None)]), ingestions(spark, []), JANUARY_2025
    )
    assert (
        with_build_time(report_df).schema.simpleString()
        == REVENUE_TABLE_SCHEMA.simpleString()
    )
    assert (
        len(
            set(collect_tuples(with_build_time(report_df).select(INSERT_TIMESTAMP_COL)))
        )
        == 1
    )
    assert set(
        collect_tuples(
            with_build_time(report_df, utc_timestamp("2025-02-01 06:00")).select(
                INSERT_TIMESTAMP_COL
            )
        )
    ) == {(utc_timestamp("2025-02-01 06:00"),)}


@pytest.mark.parametrize(
    "bound",
    ["2025-02-29", "2025-1-1", "20250101", "2025-01-01\n", "0000-01-01", "", None],
)
def test_period_parse_rejects_malformed_bound(bound):
    with pytest.raises(ValueError, match="Period bound"):
        Period.parse("2025-01-01", bound)


def test_period_rejects_datetime_bound():
    with pytest.raises(ValueError, match="not a date"):
        Period(jan(1), datetime(2025, 1, 31, 12))


@pytest.mark.parametrize(
    "period",
    [
        Period(date(2019, 12, 30), jan(2)),
        Period(jan(2), jan(2)),
        Period(jan(9), jan(2)),
    ],
)
def test_calendar_has_every_day_once(spark, period):
    assert [
        day for (day,) in collect_tuples(build_calendar(spark, period))
    ] == period.dates()


@settings(deadline=None, database=None)
@given(
    st.lists(st.builds(Period, st.dates(jan(1), jan(20)), st.dates(jan(1), jan(20))))
)
def test_merged_periods_cover_each_requested_day_once(periods):
    covered_days = [
        day for merged_period in merge_periods(periods) for day in merged_period.dates()
    ]
    assert covered_days == sorted({day for period in periods for day in period.dates()})
