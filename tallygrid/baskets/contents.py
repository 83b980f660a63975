"""Basket contents and totals, with one basket per order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tallygrid.functions.numeric import total
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.catalog import get_priced_sales
from tallygrid.plans.sales import current_sales, has_order_id
from tallygrid.scratch import materialize
from tallygrid.sources.shop import Shop


def basket_members(ingestions: DataFrame) -> DataFrame:
    """Materialize the distinct order (``basket``) and SKU (``item``) pairs that have a positive quantity."""
    sales = current_sales(ingestions.where(has_order_id() & col("sku_id").isNotNull()))
    basket_items = sales.where(col("sales") > 0).select(
        col("order_id").alias("basket"), col("sku_id").alias("item")
    )
    return materialize(basket_items.distinct(), "basket-members")


def count_baskets_per_item(basket_items: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each ``item``."""
    return basket_items.groupBy("item").agg(count("*").alias("baskets"))


def aggregate_baskets(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Aggregate lines, SKUs, units and value per order in the period, with a separate count of unpriced lines."""
    return (
        get_priced_sales(products, ingestions.where(has_order_id()), period)
        .groupBy("order_id")
        .agg(
            F.min("orderdate_utc").alias("first_day"),
            count("*").alias("line_count"),
            count_distinct("sku_id").alias("sku_count"),
            total("sales").alias("units"),
            count_if(col("price").isNull()).alias("unpriced_lines"),
            total(col("price") * col("sales")).alias("basket_value"),
        )
    )


def basket_totals(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the size and value of each of the shop's baskets."""
    shop = Shop(spark, data_dir)
    return aggregate_baskets(shop.products, shop.ingestions, period)
