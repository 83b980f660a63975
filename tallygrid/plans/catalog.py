"""The product catalog deduplicated by SKU, on its own and joined to sales.

The revenue report keeps every catalog row. Analyses must count each product once, so they use its
latest record and treat non-finite prices as null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    try_element_at,
)

from tallygrid.functions.numeric import finite_or_null, zero_if_null
from tallygrid.operators.dense import collect_daily_series
from tallygrid.operators.latest import latest_per_key
from tallygrid.operators.skew import join_lookup
from tallygrid.period import Period
from tallygrid.plans.sales import current_sales, daily_sales, filter_by_order_date


def drop_null_skus(products: DataFrame) -> DataFrame:
    return products.where(col("sku_id").isNotNull())


def get_catalog_skus(products: DataFrame) -> DataFrame:
    return drop_null_skus(products).select("sku_id").distinct()


def with_listed_flag(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``listed`` flag for whether the row's SKU is in the catalog. It is false for null SKUs."""
    flagged = join_lookup(
        df, get_catalog_skus(products).withColumn("listed", lit(True)), ["sku_id"]
    )
    return flagged.withColumn("listed", col("listed").isNotNull())


def get_current_products(products: DataFrame, *values: str) -> DataFrame:
    """Return one row per catalog SKU, with ``values`` from its latest record."""
    return latest_per_key(drop_null_skus(products), ["sku_id"], values)


def get_current_prices(products: DataFrame) -> DataFrame:
    """Return the latest ``price`` per catalog SKU, replacing non-finite prices with null."""
    return get_current_products(products, "price").withColumn(
        "price", finite_or_null("price")
    )


def get_priced_sales(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Return the period's sales with the current ``price``, which is null for unknown or unpriced products."""
    return join_lookup(
        current_sales(filter_by_order_date(ingestions, period)),
        get_current_prices(products),
        ["sku_id"],
    )


def compute_product_totals(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Return each product's ``price`` and its ``units`` and ``revenue`` for the period, including unsold products."""
    totals = (
        current_sales(filter_by_order_date(ingestions, period))
        .groupBy("sku_id")
        .agg(F.sum("sales").alias("units"))
    )
    units = zero_if_null("units")
    return (
        get_current_prices(products)
        .join(totals, "sku_id", "left")
        .select(
            "sku_id",
            "price",
            units.alias("units"),
            (col("price") * units).alias("revenue"),
        )
    )


def build_sales_series(ingestions: DataFrame, period: Period) -> DataFrame:
    """Return one row per SKU sold in the period, with ``units_by_day`` mapping each sale date to its units."""
    return (
        daily_sales(ingestions, period)
        .groupBy("sku_id")
        .agg(
            collect_daily_series("date_id", zero_if_null("sales")).alias("units_by_day")
        )
    )


def build_product_series(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Return each product's ``price`` and ``units_by_day``, including unsold products."""
    empty_series = create_map().cast("map<date,bigint>")
    return (
        get_current_prices(products)
        .join(build_sales_series(ingestions, period), "sku_id", "left")
        .withColumn("units_by_day", coalesce("units_by_day", empty_series))
    )


def units_on(date_col: Column) -> Column:
    """Look up a date's units in ``units_by_day``, defaulting to 0."""
    return zero_if_null(try_element_at("units_by_day", date_col))


def explode_daily_units(series: DataFrame, period: Period) -> DataFrame:
    """Explode each product's series into one row per day (``date_id``) with that day's ``units``."""
    return series.withColumn("date_id", explode(period.days())).withColumn(
        "units", units_on(col("date_id"))
    )


def build_product_day_grid(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Return ``price`` and ``units`` for every product and day of the period, including days without sales."""
    return explode_daily_units(
        build_product_series(products, ingestions, period), period
    ).drop("units_by_day")
