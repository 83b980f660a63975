"""The revenue report: one row per catalog row and day of a period, including days without sales."""

import uuid
from datetime import datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit

from tallygrid.functions.numeric import zero_if_null
from tallygrid.operators.dense import LayoutTransform, fill_missing_days, spread_evenly
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.sales import daily_sales
from tallygrid.schemas import REPORT_SCHEMA, INSERT_TIMESTAMP_COL, require_schema
from tallygrid.session import get_shuffle_partitions
from tallygrid.sources.shop import Shop


def revenue_report(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Build the report for a period: ``sku_id`` as a string, ``date_id``, ``price``, ``sales`` and ``revenue``.

    Each sale counts once, with the quantity from its latest ingestion. If a SKU is duplicated in the
    catalog, each of its rows gets the full sales at that row's price. Sales of SKUs missing from the
    catalog are excluded. Revenue is ``price * sales``, unrounded, and is null if the price is null.
    """
    return build_report_rows(
        products.select("sku_id", "price"),
        daily_sales(ingestions, period),
        period.days(),
    )


def build_report_rows(
    products: DataFrame,
    daily: DataFrame,
    days: Column,
    layout_fn: LayoutTransform = spread_evenly,
) -> DataFrame:
    """Build report rows from daily quantities. Extra columns from either input follow the five report columns."""
    dense_df = fill_missing_days(products, daily, ["sku_id"], days, layout_fn)
    sales = zero_if_null("sales")
    return dense_df.select(
        col("sku_id").cast("string"),
        "date_id",
        "price",
        sales.alias("sales"),
        (col("price") * sales).alias("revenue"),
        *(column for column in dense_df.columns if column not in REPORT_SCHEMA.names),
    )


def get_default_report_sql() -> str:
    """Return the Spark SQL statement that builds the same report as :func:`revenue_report`."""
    return (
        resources.files(__package__)
        .joinpath("dense_report.spark.sql")
        .read_text(encoding="utf-8")
    )


def scripted_report(
    products: DataFrame,
    ingestions: DataFrame,
    period: Period,
    script: str | None = None,
) -> DataFrame:
    """Build the report with a Spark SQL query, which must return the five report columns.

    The query reads ``IDENTIFIER(:products)`` and ``IDENTIFIER(:ingestions)``, and receives the dates
    ``:period_start`` and ``:period_end`` and the shuffle partition count ``:tasks`` as bound parameters.
    """
    spark = products.sparkSession
    sources = {"products": products, "ingestions": ingestions}
    views = {parameter: f"{parameter}_{uuid.uuid4().hex}" for parameter in sources}
    try:
        for parameter, df in sources.items():
            # Dropping a view uncaches its plan, so add a no-op filter to keep the caller's cache intact.
            df.where(lit(True)).createTempView(views[parameter])
        sql_args = {
            "period_start": period.start,
            "period_end": period.end,
            "tasks": get_shuffle_partitions(spark),
        }
        report = spark.sql(
            get_default_report_sql() if script is None else script,
            args=views | sql_args,
        )
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
    return require_schema(report, REPORT_SCHEMA, "The script's result")


def with_build_time(report: DataFrame, built_at: datetime | None = None) -> DataFrame:
    """Add the build timestamp after the five report columns. It is the same for all rows and defaults to now."""
    build_timestamp = current_timestamp() if built_at is None else lit(built_at)
    extra_cols = [
        column for column in report.columns if column not in REPORT_SCHEMA.names
    ]
    return report.select(
        *REPORT_SCHEMA.names, build_timestamp.alias(INSERT_TIMESTAMP_COL), *extra_cols
    )


def daily_revenue(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the shop's revenue report."""
    shop = Shop(spark, data_dir)
    return revenue_report(shop.products, shop.ingestions, period)


def daily_sku_units(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the shop's sale count and quantity per SKU and day, without joining the catalog or filling gaps."""
    return daily_sales(Shop(spark, data_dir).ingestions, period, sale_count=count("*"))
