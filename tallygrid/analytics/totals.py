"""Revenue aggregates: a drill-down rollup, a daily pivot for spreadsheets and totals by sales channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    map_values,
    when,
)

from tallygrid.functions.clock import start_of_week
from tallygrid.functions.numeric import total
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.catalog import (
    get_priced_sales,
    build_product_day_grid,
    build_product_series,
    units_on,
)
from tallygrid.plans.sales import channel
from tallygrid.sources.shop import Shop


def build_revenue_rollup(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Compute units, zero-unit product-day counts and revenue for five grouping sets in one aggregation.

    The levels are ``sku_week``, ``sku``, ``day``, ``week`` and ``total``. ``period_start`` is the
    day or the week's Monday.
    """
    product_days = build_product_day_grid(products, ingestions, period).withColumn(
        "week", start_of_week("date_id")
    )
    grouping_sets = [("sku_id", "week"), ("sku_id",), ("date_id",), ("week",), ()]
    by_sku, by_week, by_day = (
        grouping(column) == 0 for column in ("sku_id", "week", "date_id")
    )
    level = (
        when(by_sku & by_week, "sku_week")
        .when(by_sku, "sku")
        .when(by_day, "day")
        .when(by_week, "week")
        .otherwise("total")
    )
    # For a single product, sum units before multiplying so offsetting sales and returns net to exactly 0.
    revenue = when(by_sku, F.max("price") * F.sum("units")).otherwise(
        F.sum(col("price") * col("units"))
    )
    return (
        product_days.groupingSets(grouping_sets, "sku_id", "week", "date_id")
        .agg(
            level.alias("level"),
            F.sum("units").alias("units"),
            count_if(col("units") == 0).alias("zero_cells"),
            revenue.alias("revenue"),
        )
        .withColumn("period_start", coalesce("week", "date_id"))
        .select("level", "sku_id", "period_start", "units", "zero_cells", "revenue")
    )


def pivot_revenue_by_day(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Return one row per product with daily revenue columns ``d01``, ``d02``, ... and the period total."""
    price = col("price")
    day_cols = (
        (price * units_on(lit(day))).alias(f"d{number:02}")
        for number, day in enumerate(period.dates(), 1)
    )
    total_units = aggregate(
        map_values("units_by_day"),
        lit(0).cast("bigint"),
        lambda acc, units: acc + units,
    )
    series = build_product_series(products, ingestions, period)
    return series.select(
        "sku_id", *day_cols, (price * total_units).alias("month_revenue")
    )


def aggregate_by_channel(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Aggregate gross, returned and net revenue, with sale and cancellation counts, by day and sales channel."""
    quantity = col("sales")
    revenue = col("price") * col("sales")
    return (
        get_priced_sales(products, ingestions, period)
        .groupBy(col("orderdate_utc").alias("date_id"), channel().alias("channel"))
        .agg(
            count("*").alias("sale_count"),
            count_if(quantity == 0).alias("cancelled_sales"),
            total(when(quantity > 0, revenue)).alias("gross_revenue"),
            total(when(quantity < 0, -revenue)).alias("returned_revenue"),
        )
        .withColumn("net_revenue", col("gross_revenue") - col("returned_revenue"))
    )


def revenue_rollup(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the shop's totals by product-week, product, day and week, plus the grand total."""
    shop = Shop(spark, data_dir)
    return build_revenue_rollup(shop.products, shop.ingestions, period)


def revenue_day_matrix(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the shop's revenue with one row per product and one column per day."""
    shop = Shop(spark, data_dir)
    return pivot_revenue_by_day(shop.products, shop.ingestions, period)


def channel_daily_revenue(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the shop's daily gross and net revenue per sales channel."""
    shop = Shop(spark, data_dir)
    return aggregate_by_channel(shop.products, shop.ingestions, period)
