"""Measure the impact of late-arriving sales and corrections on previously reported figures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    try_divide,
)

from tallygrid.functions.clock import is_known_as_of, utc_day
from tallygrid.functions.numeric import total, zero_if_null
from tallygrid.operators.dense import build_calendar
from tallygrid.operators.latest import latest_per_key, latest_struct
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.catalog import get_current_prices
from tallygrid.plans.sales import current_sales, filter_by_order_date
from tallygrid.schemas import SALE_KEY, INSERT_TIMESTAMP_COL
from tallygrid.sources.shop import Shop


def find_restatements(
    products: DataFrame, ingestions: DataFrame, period: Period, closed_on: date
) -> DataFrame:
    """Return the product-days whose current units differ from those as of the end of ``closed_on``."""
    sales_at_close = latest_struct(
        ["sales"], among=is_known_as_of(INSERT_TIMESTAMP_COL, closed_on)
    )["sales"]
    sales = current_sales(
        filter_by_order_date(ingestions, period), closed_sales=sales_at_close
    )
    unit_change = col("current_units") - col("closed_units")
    return (
        sales.groupBy("sku_id", col("orderdate_utc").alias("date_id"))
        .agg(
            total("closed_sales").alias("closed_units"),
            total("sales").alias("current_units"),
        )
        .where(unit_change != 0)
        .join(get_current_prices(products), "sku_id")
        .withColumns(
            {"unit_change": unit_change, "revenue_change": col("price") * unit_change}
        )
        .drop("price")
    )


def compute_completeness_curve(
    ingestions: DataFrame, period: Period, max_age_days: int = 14
) -> DataFrame:
    """Compare the quantity known at end of day with the final quantity, per order date and age in days.

    To avoid replaying the ingestions for each age, each sale contributes its quantity delta
    at each age, and the curve is the cumulative sum of those deltas.
    """
    # Rows with null or early timestamps get age 0; rows beyond max_age_days share one overflow bucket.
    age_days = least(
        greatest(datediff(utc_day(INSERT_TIMESTAMP_COL), "orderdate_utc"), lit(0)),
        lit(max_age_days + 1),
    )
    ingestions_with_age = filter_by_order_date(ingestions, period).withColumn(
        "age_days", age_days
    )
    quantity = zero_if_null("sales")
    delta = quantity - lag(quantity, default=0).over(
        Window.partitionBy(*SALE_KEY).orderBy("age_days")
    )
    deltas = (
        latest_per_key(ingestions_with_age, [*SALE_KEY, "age_days"], ["sales"])
        .withColumn("movement", delta)
        .groupBy(col("orderdate_utc").alias("date_id"), "age_days")
        .agg(F.sum("movement").alias("movement"))
    )

    ages = explode(sequence(lit(0), lit(max_age_days + 1)))
    day_window = Window.partitionBy("date_id")
    delta_sum = F.sum(zero_if_null("movement"))
    return (
        build_calendar(ingestions.sparkSession, period)
        .withColumn("age_days", ages)
        .join(deltas, ["date_id", "age_days"], "left")
        .withColumns(
            {
                "known_units": delta_sum.over(day_window.orderBy("age_days")),
                "final_units": delta_sum.over(day_window),
            }
        )
        .where(col("age_days") <= max_age_days)
        .withColumn("share", try_divide("known_units", "final_units"))
        .drop("movement")
    )


def revenue_restatement(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the changes to the shop's report since the period's last day."""
    shop = Shop(spark, data_dir)
    return find_restatements(
        shop.products, shop.ingestions, period, closed_on=period.end
    )


def report_completeness_curve(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the completeness of each of the shop's daily totals over the following two weeks."""
    return compute_completeness_curve(Shop(spark, data_dir).ingestions, period)
