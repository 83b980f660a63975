"""Audit a revenue table for coverage, totals and output rule violations."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    isnan,
    least,
    lit,
    log1p,
    sequence,
    signum,
    when,
)

from tallygrid.functions.numeric import is_close, total, zero_if_null
from tallygrid.functions.parsing import matches
from tallygrid.operators.dense import build_calendar
from tallygrid.operators.skew import join_lookup
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.catalog import get_catalog_skus, with_listed_flag
from tallygrid.plans.report import build_report_rows
from tallygrid.plans.sales import daily_sales
from tallygrid.schemas import REVENUE_TABLE_SCHEMA, INSERT_TIMESTAMP_COL, require_schema
from tallygrid.scratch import materialize
from tallygrid.sources.shop import Shop

# The shop's legacy reports and the week they cover.
LEGACY_REPORTS = ("old_revenue_sql", "old_revenue_csv")
LEGACY_REPORT_WEEK = Period(date(2024, 11, 18), date(2024, 11, 24))

RELATIVE_TOLERANCE = 1e-9
# Prices in one log-scale bucket are always within tolerance; prices within tolerance are at most three buckets apart.
_PRICE_BUCKET_WIDTH = 0.4 * RELATIVE_TOLERANCE
_PRICE_BUCKET_RADIUS = 3


def audit_coverage(report: DataFrame, products: DataFrame, period: Period) -> DataFrame:
    """Find product-days that are ``missing``, ``repeated`` or ``unexpected``. SKUs are compared as exact strings."""
    expected = get_catalog_skus(products).select(
        col("sku_id").cast("string"),
        explode(period.days()).alias("date_id"),
        lit(True).alias("expected"),
    )
    coverage = (
        expected.unionByName(
            report.select("sku_id", "date_id", lit(False).alias("expected"))
        )
        .groupBy("sku_id", "date_id")
        .agg(
            count_if(~col("expected")).alias("row_count"),
            bool_or("expected").alias("expected"),
        )
    )
    finding = (
        when(~col("expected"), "unexpected")
        .when(col("row_count") == 0, "missing")
        .when(col("row_count") > 1, "repeated")
    )
    return coverage.select(
        "sku_id", "date_id", "row_count", finding.alias("finding")
    ).dropna(subset="finding")


def audit_totals(
    report: DataFrame, products: DataFrame, daily_units: DataFrame, period: Period
) -> DataFrame:
    """Reconcile source, orphan and reported units per day.

    ``daily_units`` holds the source quantities, as returned by :func:`daily_sales`. ``surplus_units`` is
    the reported units minus the source units of catalog SKUs; 0 means the day reconciles.
    """
    source = with_listed_flag(
        daily_units.where(period.contains("date_id")), products
    ).select(
        "date_id",
        col("sales").alias("source_units"),
        when(~col("listed"), col("sales")).alias("orphan_units"),
    )
    reported = report.where(period.contains("date_id")).select(
        "date_id", col("sales").alias("report_units")
    )
    return (
        build_calendar(report.sparkSession, period)
        .unionByName(source, allowMissingColumns=True)
        .unionByName(reported, allowMissingColumns=True)
        .groupBy("date_id")
        .agg(
            *(
                total(column).alias(column)
                for column in ("source_units", "orphan_units", "report_units")
            )
        )
        .withColumn(
            "surplus_units",
            col("report_units") + col("orphan_units") - col("source_units"),
        )
    )


def audit_output(
    report: DataFrame,
    products: DataFrame,
    period: Period,
    table_name: str = "The table",
) -> DataFrame:
    """Return one row per output ``rule`` with ``rows_checked`` and ``violations``. Raise on a schema mismatch."""
    enriched = _with_nearest_catalog_prices(
        require_schema(report, REVENUE_TABLE_SCHEMA, table_name), products
    )
    price = col("price")
    sales = col("sales")
    revenue = col("revenue")
    is_complete = price.isNotNull() & sales.isNotNull() & revenue.isNotNull()
    rules = {
        "sku_text": matches(col("sku_id"), "[0-9]+"),
        "period": period.contains("date_id"),
        "null_value": is_complete,
        "catalog_price": price.isNull()
        | is_close(price, col("price_below"), RELATIVE_TOLERANCE)
        | is_close(price, col("price_above"), RELATIVE_TOLERANCE),
        "formula": ~is_complete | is_close(revenue, price * sales, RELATIVE_TOLERANCE),
    }
    per_build_time = enriched.groupBy(INSERT_TIMESTAMP_COL).agg(
        count("*").alias("rows"),
        *(count_if(condition).alias(rule) for rule, condition in rules.items()),
    )
    pass_counts = per_build_time.agg(
        total("rows").alias("rows_checked"),
        *(total(rule).alias(rule) for rule in rules),
        # Treat the most frequent non-null timestamp as the table's build time.
        zero_if_null(
            F.max(when(col(INSERT_TIMESTAMP_COL).isNotNull(), col("rows")))
        ).alias("build_time"),
    )
    return pass_counts.unpivot("rows_checked", None, "rule", "passed").select(
        "rule",
        "rows_checked",
        (col("rows_checked") - col("passed")).alias("violations"),
    )


def _price_bucket() -> Column:
    # Cap the magnitude so infinite prices don't overflow the integer bucket id.
    magnitude = least(log1p(F.abs("price")), lit(1000.0))
    return floor(signum("price") * magnitude / _PRICE_BUCKET_WIDTH)


def _with_nearest_catalog_prices(report: DataFrame, products: DataFrame) -> DataFrame:
    """Add the SKU's nearest catalog prices on either side of each row's price, the only two that need comparing.

    Joining on SKU alone would fan out every row of a heavily duplicated product across all of its
    prices. Instead, prices are finely bucketed and each bucket keeps the nearest price on either side.
    """
    bucket_offset = explode(
        sequence(lit(-_PRICE_BUCKET_RADIUS), lit(_PRICE_BUCKET_RADIUS))
    )
    nearest_prices = (
        products.select(
            col("sku_id").cast("string"), "price", bucket_offset.alias("shift")
        )
        .where(~isnan("price"))
        .groupBy("sku_id", (_price_bucket() + col("shift")).alias("price_cell"))
        .agg(
            F.max(when(col("shift") >= 0, col("price"))).alias("price_below"),
            F.min(when(col("shift") < 0, col("price"))).alias("price_above"),
        )
    )
    return join_lookup(
        report.withColumn("price_cell", _price_bucket()),
        nearest_prices,
        ["sku_id", "price_cell"],
    )


def revenue_coverage_audit(
    spark: SparkSession, data_dir: str, period: Period = LEGACY_REPORT_WEEK
) -> DataFrame:
    """Return coverage issues in the shop's legacy SQL-based report."""
    shop = Shop(spark, data_dir)
    return audit_coverage(shop.table("old_revenue_sql"), shop.products, period)


def revenue_totals_audit(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Build a report and reconcile its daily totals against the shop's sales."""
    shop = Shop(spark, data_dir)
    daily_units = materialize(daily_sales(shop.ingestions, period), "daily-sales")
    report = build_report_rows(
        shop.products.select("sku_id", "price"), daily_units, period.days()
    )
    return audit_totals(report, shop.products, daily_units, period)


def revenue_output_audit(
    spark: SparkSession, data_dir: str, period: Period = LEGACY_REPORT_WEEK
) -> DataFrame:
    """Count violations per output rule for each of the shop's legacy reports."""
    shop = Shop(spark, data_dir)
    audits = (
        audit_output(shop.table(name), shop.products, period, name).select(
            lit(name).alias("table_name"), "*"
        )
        for name in LEGACY_REPORTS
    )
    return reduce(DataFrame.unionByName, audits)
