"""Deduplicate ingested records into sales and aggregate them into daily quantities.

A sale is keyed by SKU, order ID and order date, and may be ingested many times. The ingestion with
the latest timestamp supersedes all others, regardless of arrival order or quantity.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring, translate, trim, when

from tallygrid.functions.numeric import checked_sum
from tallygrid.operators.latest import latest_per_key
from tallygrid.period import Period
from tallygrid.schemas import INGEST_SEQ_COL, SALE_KEY, INSERT_TIMESTAMP_COL

# Columns that must be stored with a sale to decide later whether another ingestion supersedes it.
SALE_VERSION_COLUMNS = ("sales", INSERT_TIMESTAMP_COL, INGEST_SEQ_COL)


def filter_by_order_date(ingestions: DataFrame, period: Period) -> DataFrame:
    """Filter to order dates in the period. Safe before deduplication, since the date is part of the sale key."""
    return ingestions.where(period.contains("orderdate_utc"))


def has_order_id() -> Column:
    """Return a predicate matching rows whose ``order_id`` is neither null nor empty."""
    return col("order_id") != ""


def channel() -> Column:
    """Return the sales channel: the order ID's leading letter in uppercase, or ``unknown`` if there is none."""
    prefix = translate(
        substring(trim("order_id"), 1, 1), ascii_lowercase, ascii_uppercase
    )
    return when(prefix.between("A", "Z"), prefix).otherwise("unknown")


def current_sales(
    ingestions: DataFrame, /, values: Sequence[str] = ("sales",), **measures: Column
) -> DataFrame:
    """Return one row per sale, with ``values`` from its latest ingestion and ``measures`` over all its ingestions."""
    return latest_per_key(ingestions, SALE_KEY, values, **measures)


def aggregate_daily_sales(sales: DataFrame, **measures: Column) -> DataFrame:
    """Sum ``sales`` per ``sku_id`` and order date (``date_id``). The sum is null if all quantities are null."""
    return sales.groupBy("sku_id", col("orderdate_utc").alias("date_id")).agg(
        *(measure.alias(name) for name, measure in measures.items()),
        checked_sum("sales").alias("sales"),
    )


def daily_sales(ingestions: DataFrame, period: Period, **measures: Column) -> DataFrame:
    """Return the deduplicated sales quantity per SKU and day of the period. Days without sales are omitted."""
    return aggregate_daily_sales(
        current_sales(filter_by_order_date(ingestions, period)), **measures
    )
