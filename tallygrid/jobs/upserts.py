"""Upsert delivered files into tables with one current row per sale or product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from tallygrid.operators.latest import latest_per_key
from tallygrid.plans.catalog import get_current_products
from tallygrid.plans.sales import current_sales
from tallygrid.schemas import INGEST_SEQ_COL, SALE_KEY, INSERT_TIMESTAMP_COL
from tallygrid.scratch import new_scratch_path
from tallygrid.sinks.published import PublishedTable, collect_partition_values
from tallygrid.sources.csv_delivery import (
    PRODUCT_FILES,
    SALES_FILES,
    CsvDelivery,
    complaint,
)
from tallygrid.sources.shop import Shop

SALE_VALUE_COLUMNS = ("sales", INSERT_TIMESTAMP_COL)
PRODUCT_VALUE_COLUMNS = ("sku_description", "price", INSERT_TIMESTAMP_COL)
# Sequence number for existing rows. Incoming rows start at 1, so existing rows precede them and win ties.
_STORED = 0


def merge_newer(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    keep_old: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, updating a matched row only if the incoming timestamp is later.

    ``action`` records whether a row was ``inserted``, ``updated`` or ``kept``. For each column in
    ``keep_old``, the existing value is retained as ``old_<column>``.
    """
    candidates = existing.select(
        *keys, *values, lit(_STORED).alias(INGEST_SEQ_COL)
    ).unionByName(incoming.select(*keys, *values, INGEST_SEQ_COL))
    is_existing = col(INGEST_SEQ_COL) == _STORED
    old_values = {
        f"old_{column}": F.max(when(is_existing, col(column))) for column in keep_old
    }
    merged = latest_per_key(
        candidates,
        keys,
        [*values, INGEST_SEQ_COL],
        existed=bool_or(is_existing),
        **old_values,
    )
    action = (
        when(is_existing, "kept").when(col("existed"), "updated").otherwise("inserted")
    )
    return merged.select(*keys, *values, *old_values, action.alias("action"))


def init_sales_table(ingestions: DataFrame, table: PublishedTable) -> int:
    """Initialise a table for :func:`upsert_sales` with the latest ingestion of each sale."""
    return table.replace(
        current_sales(ingestions, SALE_VALUE_COLUMNS).withColumn("action", lit("kept"))
    )


def upsert_sales(
    delivery: CsvDelivery, table: PublishedTable, quarantine: PublishedTable
) -> int:
    """Atomically upsert sales files into ``table``. Idempotent except for the ``action`` column.

    The table is partitioned by order date, and partitions with no incoming rows are unchanged.
    Records from invalid files and records without a valid date are written to ``quarantine`` instead.
    """
    delivery.log_refusals()
    reason = when(
        col("sound"), complaint(delivery.layout.fields["orderdate_utc"])
    ).otherwise(
        coalesce("file_fault", "number_fault", lit("its file holds an invalid number"))
    )
    quarantine.replace(delivery.rejected(reason))

    snapshot = table.snapshot()
    valid_rows = delivery.sound_rows().where(col("orderdate_utc").isNotNull())
    days = collect_partition_values(valid_rows, "orderdate_utc")
    return table.update(
        snapshot,
        merge_newer(
            table.read(snapshot, days), valid_rows, SALE_KEY, SALE_VALUE_COLUMNS
        ),
        replacing=days,
    )


def upsert_products(delivery: CsvDelivery, table: PublishedTable) -> int:
    """Atomically upsert valid product files into ``table``, recording each product's ``old_price``."""
    delivery.log_refusals()
    snapshot = table.snapshot()
    merged = merge_newer(
        table.read(snapshot),
        delivery.sound_rows(),
        ["sku_id"],
        PRODUCT_VALUE_COLUMNS,
        keep_old=["price"],
    )
    return table.update(snapshot, merged, replacing=None)


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the shop's current sales, upsert its delivered files and read the table back."""
    shop = Shop(spark, data_dir)
    base_dir = new_scratch_path(spark, "sales-upsert")
    table = PublishedTable(spark, f"{base_dir}/sales", partition_by="orderdate_utc")
    init_sales_table(shop.ingestions, table)
    upsert_sales(
        shop.delivery(SALES_FILES),
        table,
        PublishedTable(spark, f"{base_dir}/set-aside"),
    )
    return table.read()


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the shop's current catalog, upsert its delivered files and read the table back."""
    shop = Shop(spark, data_dir)
    table = PublishedTable(spark, new_scratch_path(spark, "catalog"))
    table.replace(get_current_products(shop.products, *PRODUCT_VALUE_COLUMNS))
    upsert_products(shop.delivery(PRODUCT_FILES), table)
    return table.read()
