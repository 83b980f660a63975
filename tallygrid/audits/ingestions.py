"""Audit how raw ingestions are deduplicated and find cases where the result may be unreliable."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc_nulls_last,
    length,
    min_by,
    octet_length,
    struct,
    trim,
    when,
)

from tallygrid.functions.numeric import total, zero_if_null
from tallygrid.operators.latest import ingestion_recency, latest_per_key
from tallygrid.operators.running import (
    with_preceding_aggregates,
    apply_with_hot_key_slicing,
)
from tallygrid.operators.skew import HOT_KEY_ROW_THRESHOLD
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.catalog import with_listed_flag
from tallygrid.plans.sales import (
    SALE_VERSION_COLUMNS,
    current_sales,
    has_order_id,
    filter_by_order_date,
)
from tallygrid.schemas import INGEST_SEQ_COL, SALE_KEY, INSERT_TIMESTAMP_COL
from tallygrid.sources.shop import Shop


def explain_ingestions(
    products: DataFrame,
    ingestions: DataFrame,
    period: Period,
    hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Map each ingestion to its sale's surviving record and a disposition: counted, or the reason for exclusion."""
    latest_first = [desc_nulls_last(INSERT_TIMESTAMP_COL), asc(INGEST_SEQ_COL)]

    def with_superseding_seq(df: DataFrame, slice_by: Column | None) -> DataFrame:
        version = struct(*ingestion_recency(), INGEST_SEQ_COL)
        ranked = with_preceding_aggregates(
            df, SALE_KEY, latest_first, slice_by, winner=(F.max, version)
        )
        return ranked.select(
            *ingestions.columns, col("winner")[INGEST_SEQ_COL].alias("beaten_by")
        )

    annotated = apply_with_hot_key_slicing(
        ingestions, SALE_KEY, latest_first, with_superseding_seq, hot_key_rows
    )
    # Only surviving records need the catalog lookup. Superseded rows join on their sequence number to avoid skew.
    is_superseded = col("beaten_by").isNotNull()
    annotated = annotated.withColumn(
        "sku_id", when(is_superseded, col(INGEST_SEQ_COL)).otherwise(col("sku_id"))
    )
    disposition = (
        when(is_superseded, "superseded")
        .when(col("orderdate_utc").isNull(), "no_date")
        .when(~period.contains("orderdate_utc"), "out_of_period")
        .when(~col("listed"), "unknown_sku")
        .when(col("sales").isNull(), "no_quantity")
        .otherwise("counted")
    )
    return with_listed_flag(annotated, products).select(
        INGEST_SEQ_COL,
        coalesce("beaten_by", INGEST_SEQ_COL).alias("winner_seq"),
        disposition.alias("disposition"),
    )


def measure_overstatement(ingestions: DataFrame, period: Period) -> DataFrame:
    """Compare raw and deduplicated quantities per SKU."""
    sales = current_sales(
        filter_by_order_date(ingestions, period),
        copies=count("*"),
        copied_units=F.sum("sales"),
    )
    raw_units = col("raw_units")
    units = col("units")
    return (
        sales.groupBy("sku_id")
        .agg(
            F.sum("copies").alias("ingestions"),
            total("copied_units").alias("raw_units"),
            count("*").alias("sale_count"),
            total("sales").alias("units"),
        )
        .withColumns(
            {
                "excess_units": raw_units - units,
                "factor": when(units > 0, raw_units / units),
            }
        )
    )


def find_tie_conflicts(ingestions: DataFrame) -> DataFrame:
    """Find sales whose latest ingestions tie on timestamp but differ in quantity. Null counts as a distinct value."""
    aggregates = {
        "tied_rows": count("*"),
        "kept_sales": min_by("sales", INGEST_SEQ_COL),
        "min_sales": F.min("sales"),
        "max_sales": F.max("sales"),
        "conflict": (F.min("sales") != F.max("sales"))
        | count("sales").between(1, count("*") - 1),
    }
    per_timestamp = ingestions.groupBy(*SALE_KEY, INSERT_TIMESTAMP_COL).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return (
        latest_per_key(
            per_timestamp,
            SALE_KEY,
            [INSERT_TIMESTAMP_COL, *aggregates],
            recency=[INSERT_TIMESTAMP_COL],
        )
        .where("conflict")
        .drop("conflict")
    )


def find_redated_lines(ingestions: DataFrame) -> DataFrame:
    """Find order lines with multiple order dates. ``stale_units`` sums all but the most recently ingested date."""
    fully_keyed = ingestions.where(
        col("sku_id").isNotNull() & col("orderdate_utc").isNotNull() & has_order_id()
    )
    order_lines = latest_per_key(
        current_sales(fully_keyed, SALE_VERSION_COLUMNS),
        ["sku_id", "order_id"],
        ["orderdate_utc", "sales"],
        day_count=count("*"),
        first_day=F.min("orderdate_utc"),
        last_day=F.max("orderdate_utc"),
        units=total("sales"),
    )
    return order_lines.where(col("day_count") > 1).select(
        "sku_id",
        "order_id",
        "day_count",
        "first_day",
        "last_day",
        col("orderdate_utc").alias("latest_day"),
        "units",
        (col("units") - zero_if_null("sales")).alias("stale_units"),
    )


def find_irregular_order_ids(ingestions: DataFrame, period: Period) -> DataFrame:
    """Summarize, by day and ``flaw``, the sales whose order id may break deduplication.

    Sales without an id collapse into one per SKU and day, so valid sales are lost. A padded,
    lowercase or non-ASCII id is a distinct key, so a resend with different formatting is double-counted.
    """
    order_id = col("order_id")
    issue_type = (
        when(order_id.isNull() | (trim(order_id) == ""), "missing")
        .when(order_id != trim(order_id), "padded")
        .when(octet_length(order_id) != length(order_id), "non_ascii")
        .when(order_id.rlike("[a-z]"), "lower_case")
    )
    return (
        current_sales(
            filter_by_order_date(ingestions, period).where(issue_type.isNotNull()),
            copies=count("*"),
        )
        .groupBy(col("orderdate_utc").alias("date_id"), issue_type.alias("flaw"))
        .agg(
            F.sum("copies").alias("ingestions"),
            count("*").alias("sale_count"),
            total("sales").alias("units"),
        )
    )


def ingestion_disposition(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the disposition of each of the shop's ingestions."""
    shop = Shop(spark, data_dir)
    return explain_ingestions(shop.products, shop.ingestions, period)


def duplicate_overstatement(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Measure how much the shop's quantities would be overstated without deduplication."""
    return measure_overstatement(Shop(spark, data_dir).ingestions, period)


def timestamp_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's sales whose quantity depends on the deduplication tie-breaker."""
    return find_tie_conflicts(Shop(spark, data_dir).ingestions)


def redated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's order lines that are counted on more than one day."""
    return find_redated_lines(Shop(spark, data_dir).ingestions)


def irregular_order_ids(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Count the shop's sales with a missing or malformed order id."""
    return find_irregular_order_ids(Shop(spark, data_dir).ingestions, period)
