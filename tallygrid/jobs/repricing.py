"""Apply catalog updates to a published report without rereading the raw sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, pmod, when

from tallygrid.functions.clock import utc_day
from tallygrid.operators.latest import ingestion_recency, latest_per_key
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.catalog import drop_null_skus
from tallygrid.plans.report import build_report_rows, with_build_time
from tallygrid.plans.sales import daily_sales
from tallygrid.schemas import INGEST_SEQ_COL, INSERT_TIMESTAMP_COL
from tallygrid.scratch import new_scratch_path
from tallygrid.sinks.published import PublishedTable, collect_partition_values
from tallygrid.sources.shop import Shop

SKU_BUCKETS = 16
_CATALOG_COLUMNS = ("price", INSERT_TIMESTAMP_COL, INGEST_SEQ_COL, "price_batch")


class RepricedReport:
    """A revenue table under ``base_dir`` with one row per product and day, at each product's latest price.

    The ``report`` is stored alongside the current ``catalog`` and the ``daily`` quantities of all SKUs,
    including unlisted ones, so that sales are available for products added later. All three tables are
    hash-partitioned by SKU, and each catalog batch rewrites only the affected partitions.
    ``price_batch`` is the batch that set a product's price.
    """

    def __init__(self, spark: SparkSession, period: Period, base_dir: str) -> None:
        self.period = period
        self.daily, self.catalog, self.report = (
            PublishedTable(spark, f"{base_dir}/{name}", "sku_bucket")
            for name in ("daily", "catalog", "report")
        )

    def build(self, products: DataFrame, ingestions: DataFrame) -> int:
        """Aggregate and store daily sales once, then publish the report with ``products`` as batch 0."""
        self.daily.append(
            daily_sales(ingestions, self.period).withColumn(
                "sku_bucket", _sku_bucket()
            ),
            batch=0,
        )
        return self.refresh(products, batch=0)

    def refresh(self, products: DataFrame, batch: int) -> int:
        """Upsert catalog rows, update the report atomically and return the number of report rows rewritten.

        Batch numbers must increase. Reapplying a batch completes it if it was interrupted and is otherwise a no-op.
        """
        report_snapshot = self.report.snapshot()
        catalog_snapshot = self.catalog.snapshot()
        if report_snapshot.has_batch(batch):
            return 0
        if catalog_snapshot.last_batch not in (report_snapshot.last_batch, batch):
            raise ValueError(
                f"Batch {catalog_snapshot.last_batch} must be completed before batch {batch}"
            )

        incoming = drop_null_skus(products).withColumns(
            {"price_batch": lit(batch), "sku_bucket": _sku_bucket()}
        )
        self.catalog.merge(
            incoming.select("sku_id", "sku_bucket", *_CATALOG_COLUMNS),
            _get_latest_catalog_rows,
            batch,
        )
        buckets = collect_partition_values(incoming, "sku_bucket")
        prices = self.catalog.read(partitions=buckets).select(
            "sku_id", "price", "price_batch", "sku_bucket"
        )
        rows = build_report_rows(
            prices,
            self.daily.read(partitions=buckets).drop("sku_bucket"),
            self.period.days(),
        )
        return self.report.update(
            report_snapshot, with_build_time(rows), buckets, batch
        )


def _sku_bucket() -> Column:
    return pmod(F.hash("sku_id"), lit(SKU_BUCKETS))


def _get_latest_catalog_rows(listings: DataFrame) -> DataFrame:
    """Return the latest catalog row per SKU, keeping the earliest batch if a row was redelivered."""
    return latest_per_key(
        listings,
        ["sku_id", "sku_bucket"],
        _CATALOG_COLUMNS,
        [*ingestion_recency(), -col("price_batch")],
    )


def revenue_catalog_refresh(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Publish the shop's report with the pre-period catalog, then apply 15 days of updates, followed by the rest."""
    shop = Shop(spark, data_dir)
    table = RepricedReport(spark, period, new_scratch_path(spark, "repriced-revenue"))
    day_offset = datediff(utc_day(INSERT_TIMESTAMP_COL), period.first_day)
    batch_expr = when(day_offset >= 15, 2).when(day_offset >= 0, 1).otherwise(0)
    table.build(shop.products.where(batch_expr == 0), shop.ingestions)
    for batch in (1, 2):
        table.refresh(shop.products.where(batch_expr == batch), batch)
    return table.report.read().drop(INSERT_TIMESTAMP_COL, "sku_bucket")
