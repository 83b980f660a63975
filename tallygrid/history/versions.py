"""Version history (SCD Type 2) of each sale's quantity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from tallygrid.functions.clock import is_known_as_of
from tallygrid.functions.numeric import zero_if_null
from tallygrid.operators.latest import ingestion_recency
from tallygrid.operators.running import (
    with_preceding_aggregates,
    apply_with_hot_key_slicing,
)
from tallygrid.operators.skew import HOT_KEY_ROW_THRESHOLD
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.report import build_report_rows
from tallygrid.plans.sales import filter_by_order_date, aggregate_daily_sales
from tallygrid.schemas import INGEST_SEQ_COL, SALE_KEY, INSERT_TIMESTAMP_COL
from tallygrid.scratch import checkpoint
from tallygrid.sources.shop import Shop

TIME_ORDER = (INSERT_TIMESTAMP_COL, INGEST_SEQ_COL)


def find_value_changes(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_by: Sequence[str],
    slice_by: Column | None,
) -> DataFrame:
    """Return the rows that change their key's ``value_col``, including to or from null, in ``order_by`` order.

    ``replaced`` contains the previous version as a struct, or null for a key's first row.
    """
    version = struct(*ingestion_recency(), value_col)
    df = with_preceding_aggregates(
        df, keys, order_by, slice_by, replaced=(F.max, version)
    )
    previous = col("replaced")
    is_newer = coalesce(
        col(INSERT_TIMESTAMP_COL) > previous[INSERT_TIMESTAMP_COL],
        col(INSERT_TIMESTAMP_COL).isNotNull(),
    )
    return df.where(
        previous.isNull() | (is_newer & ~col(value_col).eqNullSafe(previous[value_col]))
    )


def build_version_history(
    ingestions: DataFrame, hot_key_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Return one row per version of a sale's quantity, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""
    return apply_with_hot_key_slicing(
        ingestions, SALE_KEY, TIME_ORDER, _build_versions, hot_key_rows
    )


def _build_versions(ingestions: DataFrame, slice_by: Column | None) -> DataFrame:
    changes = find_value_changes(
        ingestions, SALE_KEY, "sales", TIME_ORDER, slice_by
    ).drop("replaced")
    reverse_slice_by = None
    if slice_by is not None:
        # Checkpoint because each sliced pass reads its input twice.
        changes = checkpoint(changes)
        reverse_slice_by = -slice_by
    numbered = with_preceding_aggregates(
        changes, SALE_KEY, [INSERT_TIMESTAMP_COL], slice_by, earlier=(F.sum, lit(1))
    )
    versions = with_preceding_aggregates(
        numbered,
        SALE_KEY,
        [desc(INSERT_TIMESTAMP_COL)],
        reverse_slice_by,
        valid_to=(F.min, col(INSERT_TIMESTAMP_COL)),
    )
    return versions.select(
        *SALE_KEY,
        (zero_if_null("earlier") + 1).cast("int").alias("version_no"),
        "sales",
        col(INSERT_TIMESTAMP_COL).alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def build_report_as_of(
    products: DataFrame, history: DataFrame, period: Period, as_of_date: date
) -> DataFrame:
    """Build the period's report from the catalog rows and sale versions known at the end of ``as_of_date``."""
    is_effective = is_known_as_of("valid_from", as_of_date) & (
        col("is_current") | ~is_known_as_of("valid_to", as_of_date)
    )
    daily_sales = aggregate_daily_sales(
        filter_by_order_date(history, period).where(is_effective)
    )
    return build_report_rows(
        products.where(is_known_as_of(INSERT_TIMESTAMP_COL, as_of_date)).select(
            "sku_id", "price"
        ),
        daily_sales,
        period.days(),
    )


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of all the shop's sales."""
    return build_version_history(Shop(spark, data_dir).ingestions)


def revenue_at_close(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Reconstruct the shop's report as of the end of the period from its sale version history."""
    shop = Shop(spark, data_dir)
    return build_report_as_of(
        shop.products,
        build_version_history(filter_by_order_date(shop.ingestions, period)),
        period,
        period.end,
    )
