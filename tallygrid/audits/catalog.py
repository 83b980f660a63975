"""Find catalog issues that distort the report: missing and duplicate SKUs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallygrid.functions.numeric import finite_or_null, total, zero_if_null
from tallygrid.operators.latest import latest_per_key
from tallygrid.operators.skew import join_lookup
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.catalog import drop_null_skus, get_catalog_skus
from tallygrid.plans.sales import current_sales, filter_by_order_date
from tallygrid.scratch import materialize
from tallygrid.sources.shop import Shop


def find_orphan_sales(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Summarize, per SKU, the sales excluded from the period's report because the SKU is null or not in the catalog."""
    orphans = join_lookup(
        filter_by_order_date(ingestions, period),
        get_catalog_skus(products),
        ["sku_id"],
        "left_anti",
    )
    return (
        current_sales(orphans)
        .groupBy("sku_id")
        .agg(
            count("*").alias("sale_count"),
            count_distinct("order_id").alias("order_count"),
            total("sales").alias("units"),
            F.min("orderdate_utc").alias("first_day"),
            F.max("orderdate_utc").alias("last_day"),
        )
    )


def find_duplicate_products(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Find SKUs with multiple catalog rows and the ``extra_revenue`` their superseded rows add to the report."""
    catalog = drop_null_skus(products).withColumn("price", finite_or_null("price"))
    duplicates = latest_per_key(
        catalog, ["sku_id"], ["price"], copies=count("*")
    ).where(col("copies") > 1)
    duplicates = materialize(
        duplicates.withColumnRenamed("price", "latest_price"), "repeated-skus"
    )

    superseded_count = col("count") - col("price").eqNullSafe(col("latest_price")).cast(
        "int"
    )
    prices = (
        join_lookup(
            catalog.groupBy("sku_id", "price").count(), duplicates, ["sku_id"], "inner"
        )
        .groupBy("sku_id", "copies", "latest_price")
        .agg(
            count("price").alias("price_count"),
            total(col("price") * superseded_count).alias("other_prices"),
        )
    )
    affected_ingestions = join_lookup(
        filter_by_order_date(ingestions, period), duplicates, ["sku_id"], "left_semi"
    )
    units_by_sku = (
        current_sales(affected_ingestions)
        .groupBy("sku_id")
        .agg(F.sum("sales").alias("units"))
    )
    units = zero_if_null("units")
    return prices.join(units_by_sku, "sku_id", "left").select(
        "sku_id",
        "copies",
        "price_count",
        "latest_price",
        units.alias("units"),
        (units * col("other_prices")).alias("extra_revenue"),
    )


def orphan_sales(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return SKUs that have sales but are missing from the shop's catalog."""
    shop = Shop(spark, data_dir)
    return find_orphan_sales(shop.products, shop.ingestions, period)


def duplicate_products(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return SKUs that appear more than once in the shop's catalog."""
    shop = Shop(spark, data_dir)
    return find_duplicate_products(shop.products, shop.ingestions, period)
