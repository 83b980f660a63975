"""Estimate daily revenue from a deterministic sample of orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tallygrid.functions.numeric import total
from tallygrid.operators.dense import build_calendar
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.catalog import get_priced_sales
from tallygrid.sources.shop import Shop


def sample_orders(ingestions: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all ingestions for a sampled ``fraction`` of orders; rows without an order id count as one order.

    Sampling hashes the order id, so it is reproducible and keeps each sale together with its corrections.
    """
    normalized_hash = xxhash64(lit(seed), "order_id") / 2.0**64 + 0.5
    return ingestions.where(normalized_hash < fraction)


def estimate_revenue(
    products: DataFrame,
    ingestions: DataFrame,
    period: Period,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Return the sampled order count and extrapolated total revenue for each day."""
    daily_estimates = (
        get_priced_sales(products, sample_orders(ingestions, fraction, seed), period)
        .groupBy("order_id", col("orderdate_utc").alias("date_id"))
        .agg(total(col("price") * col("sales")).alias("value"))
        .groupBy("date_id")
        .agg(
            count("*").alias("sampled_orders"),
            (F.sum("value") / fraction).alias("est_revenue"),
        )
    )
    return (
        build_calendar(ingestions.sparkSession, period)
        .join(daily_estimates, "date_id", "left")
        .fillna(0)
    )


def sampled_revenue_estimate(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Estimate the shop's daily revenue from a 10% sample of its orders."""
    shop = Shop(spark, data_dir)
    return estimate_revenue(shop.products, shop.ingestions, period)
