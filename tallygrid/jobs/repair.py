"""Rebuild a dense revenue table from corrupted reports whose source sales data is no longer available."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, regexp_extract, when

from tallygrid.audits.reports import LEGACY_REPORT_WEEK
from tallygrid.functions.clock import is_known_as_of
from tallygrid.jobs.builds import publish_report
from tallygrid.operators.latest import latest_per_key
from tallygrid.period import Period
from tallygrid.plans.catalog import get_current_products, with_listed_flag
from tallygrid.plans.report import build_report_rows
from tallygrid.schemas import REPORT_SCHEMA, REVENUE_TABLE_SCHEMA, INSERT_TIMESTAMP_COL
from tallygrid.scratch import materialize, new_scratch_path
from tallygrid.sinks import Target
from tallygrid.sinks.published import PublishedTable
from tallygrid.sources.shop import Shop

# Matches SKUs reformatted by spreadsheets: padded with spaces or zeros, or converted to a decimal.
_MALFORMED_SKU_PATTERN = r"\A *([0-9]+)(?:\.0)? *\z"


def repair_report(
    reports: Mapping[str, DataFrame],
    products: DataFrame,
    period: Period,
    target: Target,
    quarantine: Target,
) -> DataFrame:
    """Reconcile the named ``reports`` and publish one row per product and day in the period.

    Products and prices come from the catalog as of period end. The latest valid row per SKU and day is
    used, with ties broken by the first listed report, then the lowest quantity. Invalid rows are written to
    ``quarantine`` with their source report and rejection reason. Returns the repaired rows with their
    ``origin`` (``filled`` if no report had a valid row) and a ``disputed`` flag for conflicting quantities.
    """
    catalog = materialize(
        get_current_products(
            products.where(is_known_as_of(INSERT_TIMESTAMP_COL, period.end)), "price"
        ),
        "catalog",
    )
    tagged_reports = (
        report.select(
            *REVENUE_TABLE_SCHEMA.names,
            lit(name).alias("origin"),
            lit(-index).alias("precedence"),
        )
        for index, (name, report) in enumerate(reports.items())
    )
    rows = _with_rejection_reason(
        reduce(DataFrame.unionByName, tagged_reports), catalog, period
    )
    quarantine.replace(
        rows.where(col("reason").isNotNull()).drop("sku_id", "precedence")
    )

    order_by = [INSERT_TIMESTAMP_COL, "precedence", bitwise_not("sales")]
    valid_rows = rows.where(col("reason").isNull())
    has_conflict = F.min("sales") != F.max("sales")
    latest_rows = latest_per_key(
        valid_rows,
        ["sku_id", "date_id"],
        ["sales", "origin"],
        order_by,
        disputed=has_conflict,
    )
    repaired = build_report_rows(
        catalog, materialize(latest_rows, "salvaged-cells"), period.days()
    )
    publish_report(repaired.select(*REPORT_SCHEMA.names), target)
    return repaired.fillna({"origin": "filled", "disputed": False})


def _with_rejection_reason(
    rows: DataFrame, catalog: DataFrame, period: Period
) -> DataFrame:
    """Parse ``sku_text`` as a numeric SKU and add a rejection ``reason``, which is null for valid rows."""
    sku_id = regexp_extract("sku_text", _MALFORMED_SKU_PATTERN, 1).try_cast("bigint")
    reason = (
        when(col("sales").isNull(), "no quantity")
        .when(~period.contains("date_id").eqNullSafe(True), "day outside the period")
        .when(col("sku_id").isNull(), "malformed SKU")
        .when(~col("listed"), "unknown SKU")
    )
    parsed_rows = rows.withColumnRenamed("sku_id", "sku_text").withColumn(
        "sku_id", sku_id
    )
    return (
        with_listed_flag(parsed_rows, catalog)
        .withColumn("reason", reason)
        .drop("listed")
    )


def revenue_table_repair(
    spark: SparkSession, data_dir: str, period: Period = LEGACY_REPORT_WEEK
) -> DataFrame:
    """Reconcile the shop's two legacy reports into one table and return it with the source of each quantity."""
    shop = Shop(spark, data_dir)
    base_dir = new_scratch_path(spark, "repair")
    reports = {
        "csv": shop.table("old_revenue_csv"),
        "sql": shop.table("old_revenue_sql"),
    }
    target, quarantine = (
        PublishedTable(spark, f"{base_dir}/{name}")
        for name in ("revenue", "quarantine")
    )
    return repair_report(reports, shop.products, period, target, quarantine)
