"""Derive price history from successive catalog rows for each SKU."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    greatest,
    last,
    least,
    struct,
    try_element_at,
)

from tallygrid.functions.clock import utc_day
from tallygrid.functions.numeric import finite_or_null
from tallygrid.history.versions import TIME_ORDER, find_value_changes
from tallygrid.operators.dense import collect_daily_series
from tallygrid.operators.latest import latest_per_key
from tallygrid.operators.running import apply_with_hot_key_slicing
from tallygrid.operators.skew import join_lookup
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.catalog import (
    drop_null_skus,
    build_sales_series,
    units_on,
    explode_daily_units,
)
from tallygrid.schemas import INSERT_TIMESTAMP_COL
from tallygrid.scratch import materialize
from tallygrid.sources.shop import Shop


def _price_series(products: DataFrame, period: Period) -> DataFrame:
    """Build a ``changes`` map for each catalog SKU, from effective date to a struct with that day's ``price``.

    Earlier and later rows are clamped to the days just outside the period, so the series size
    is bounded regardless of the length of a SKU's history.
    """
    day_before = date_sub(period.first_day, 1)
    day_after = date_add(period.last_day, 1)
    catalog_rows = drop_null_skus(products).withColumn(
        "from_day",
        least(greatest(utc_day(INSERT_TIMESTAMP_COL), day_before), day_after),
    )
    return (
        latest_per_key(catalog_rows, ["sku_id", "from_day"], ["price"])
        .groupBy("sku_id")
        .agg(
            collect_daily_series(
                "from_day", struct(finite_or_null("price").alias("price"))
            ).alias("changes")
        )
    )


def compute_revenue_at_historic_prices(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Compute revenue for every catalog SKU and day, using the price as of the end of that day in UTC.

    The price is null before the SKU's first catalog row, and whenever the effective row has
    no finite price; there is no fallback to an older price.
    """
    series = _price_series(products, period).join(
        build_sales_series(ingestions, period), "sku_id", "left"
    )
    running_window = (
        Window.partitionBy("sku_id")
        .orderBy("date_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_row = last(
        try_element_at("changes", col("date_id")), ignorenulls=True
    ).over(running_window)
    return (
        explode_daily_units(series, period.with_lead_in(1))
        .select("sku_id", "date_id", effective_row["price"].alias("price"), "units")
        .where(period.contains("date_id"))
        .withColumn("revenue", col("price") * col("units"))
    )


def measure_price_changes(
    products: DataFrame, ingestions: DataFrame, period: Period, window_days: int = 7
) -> DataFrame:
    """Return each price change in the period, with units sold in the ``window_days`` before and after its date.

    Transitions to or from a null or non-finite price count as changes, as does each change within a day.
    A SKU's first listing does not. Timestamp ties are resolved by keeping the first row ingested.
    """

    def find_price_changes(df: DataFrame, slice_by: Column | None) -> DataFrame:
        changed = find_value_changes(
            df, ["sku_id"], "price", TIME_ORDER, slice_by
        ).where(col("replaced").isNotNull())
        return changed.select(
            "sku_id",
            col(INSERT_TIMESTAMP_COL).alias("changed_at"),
            utc_day(INSERT_TIMESTAMP_COL).alias("changed_on"),
            col("replaced.price").alias("old_price"),
            col("price").alias("new_price"),
        )

    prices = drop_null_skus(products).select(
        "sku_id", *TIME_ORDER, finite_or_null("price").alias("price")
    )
    changes = apply_with_hot_key_slicing(
        prices, ["sku_id"], TIME_ORDER, find_price_changes
    ).where(period.contains("changed_on"))
    changes = materialize(changes, "price-changes")
    affected_ingestions = join_lookup(
        ingestions, changes.select("sku_id").distinct(), ["sku_id"], "left_semi"
    )
    padded_period = Period(
        period.start - timedelta(days=window_days),
        period.end + timedelta(days=window_days),
    )

    def sum_units(direction: int) -> Column:
        return sum(
            units_on(date_add("changed_on", direction * offset))
            for offset in range(1, window_days + 1)
        )

    return changes.join(
        build_sales_series(affected_ingestions, padded_period), "sku_id", "left"
    ).select(
        *changes.columns,
        sum_units(-1).alias("units_before"),
        sum_units(1).alias("units_after")
    )


def revenue_at_historic_price(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the shop's daily revenue per product at each day's effective price."""
    shop = Shop(spark, data_dir)
    return compute_revenue_at_historic_prices(shop.products, shop.ingestions, period)


def price_change_response(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the units sold in the week before and after each of the shop's price changes."""
    shop = Shop(spark, data_dir)
    return measure_price_changes(shop.products, shop.ingestions, period)
