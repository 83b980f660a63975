"""Export the revenue report in the sort order that the dashboard expects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from tallygrid.operators.skew import HOT_KEY_ROW_THRESHOLD, split_hot_keys
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.report import build_report_rows
from tallygrid.plans.sales import daily_sales
from tallygrid.schemas import INGEST_SEQ_COL, REPORT_SCHEMA
from tallygrid.scratch import new_scratch_path
from tallygrid.sinks.exports import (
    range_partition_for_export,
    build_ordered_writer,
    read_ordered,
)
from tallygrid.sources.shop import Shop


def build_range_partitioned_report(
    products: DataFrame,
    ingestions: DataFrame,
    period: Period,
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Build the report with each row's catalog ``ingest_seq``, range-partitioned in ascending export order.

    Catalog rows are partitioned before being exploded by day. Hot SKUs, which have too many catalog
    rows for one task, are exploded first so that they can span multiple partitions.
    """
    regular_products, hot_products = split_hot_keys(
        products.select("sku_id", "price", INGEST_SEQ_COL), ["sku_id"], hot_key_rows
    )
    catalog = regular_products.withColumn("only_day", lit(None).cast("date"))
    only_day = col("only_day")
    if hot_products is not None:
        catalog = catalog.unionByName(
            hot_products.withColumn("only_day", explode(period.days()))
        )
    days = when(only_day.isNull(), period.days()).otherwise(array(only_day))
    range_keys = [
        col("sku_id").cast("string"),
        only_day,
        when(only_day.isNotNull(), col(INGEST_SEQ_COL)),
    ]
    report = build_report_rows(
        catalog,
        daily_sales(ingestions, period),
        days,
        lambda df: range_partition_for_export(df, range_keys),
    )
    return report.drop("only_day")


def export_report(
    products: DataFrame, ingestions: DataFrame, period: Period, output_dir: str
) -> None:
    """Write the report to a new directory, sorted by SKU as a string ("10" before "2"), date and ``ingest_seq``."""
    report = build_range_partitioned_report(products, ingestions, period)
    build_ordered_writer(
        report, ["sku_id", "date_id", INGEST_SEQ_COL], REPORT_SCHEMA.names
    ).parquet(output_dir)


def ordered_revenue_export(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Export the shop's report and read it back with each row's position in the output files."""
    shop = Shop(spark, data_dir)
    output_dir = new_scratch_path(spark, "revenue-export")
    export_report(shop.products, shop.ingestions, period, output_dir)
    return read_ordered(spark, output_dir, REPORT_SCHEMA)
