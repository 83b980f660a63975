"""Validate delivered CSV files before building a report from them."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallygrid.functions.parsing import parse_timestamp
from tallygrid.operators.latest import ingestion_recency, latest_struct
from tallygrid.plans.sales import SALE_VERSION_COLUMNS, current_sales
from tallygrid.schemas import INGEST_SEQ_COL, SALE_KEY, INSERT_TIMESTAMP_COL
from tallygrid.sources.csv_delivery import (
    PRODUCT_FILES,
    SALES_FILES,
    CsvDelivery,
    CsvLayout,
    inspect_files,
)
from tallygrid.sources.shop import Shop


def find_text_order_conflicts(sales_files: CsvDelivery) -> DataFrame:
    """Find sales whose latest record differs between lexicographic and chronological order, with both records' values.

    File-based builds compare timestamps as strings, which is unreliable with mixed formats or time zones.
    """
    records = sales_files.sound_rows(
        keep_as_text=["orderdate_utc", INSERT_TIMESTAMP_COL]
    )
    records = records.withColumn("instant", parse_timestamp(col(INSERT_TIMESTAMP_COL)))
    latest = current_sales(
        records,
        SALE_VERSION_COLUMNS,
        by_time=latest_struct(SALE_VERSION_COLUMNS, ingestion_recency("instant")),
    )
    latest_by_time = col("by_time")
    return latest.where(col(INGEST_SEQ_COL) != latest_by_time[INGEST_SEQ_COL]).select(
        *SALE_KEY,
        col(INSERT_TIMESTAMP_COL).alias("text_stamp"),
        latest_by_time[INSERT_TIMESTAMP_COL].alias("time_stamp"),
        col("sales").alias("text_sales"),
        latest_by_time["sales"].alias("time_sales"),
    )


def _check_both_sources(check: Callable[[CsvLayout], DataFrame]) -> DataFrame:
    results = (
        check(layout).select(lit(layout.source).alias("source"), "*")
        for layout in (PRODUCT_FILES, SALES_FILES)
    )
    return reduce(DataFrame.unionByName, results)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required columns, extra columns and the row count for each of the shop's delivered files."""
    shop = Shop(spark, data_dir)
    columns = ["file_id", "missing_columns", "extra_columns", "header_ok", "data_rows"]
    return _check_both_sources(
        lambda layout: inspect_files(spark, shop.restored_files(layout), layout).select(
            *columns
        )
    )


def csv_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields in the shop's files that would fail a build, or silently drop or misorder a sale."""
    shop = Shop(spark, data_dir)
    return _check_both_sources(
        lambda layout: shop.delivery(layout).violations().drop("file")
    )


def timestamp_text_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales in the shop's files that deduplicate differently by string and by parsed timestamp."""
    return find_text_order_conflicts(Shop(spark, data_dir).delivery(SALES_FILES))
