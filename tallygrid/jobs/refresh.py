"""Incrementally refresh a published revenue table, recomputing only the data affected by new ingestions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallygrid.functions.clock import is_known_as_of
from tallygrid.functions.numeric import zero_if_null
from tallygrid.operators.latest import latest_struct
from tallygrid.operators.skew import join_lookup
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.report import build_report_rows, with_build_time
from tallygrid.plans.sales import (
    SALE_VERSION_COLUMNS,
    current_sales,
    filter_by_order_date,
    aggregate_daily_sales,
)
from tallygrid.schemas import SALE_KEY, INSERT_TIMESTAMP_COL
from tallygrid.scratch import new_scratch_path
from tallygrid.sinks.published import PublishedTable
from tallygrid.sources.shop import Shop

BATCHES_PER_COMPACTION = 50


class IncrementalReport:
    """A revenue table under ``base_dir``, with a ``log`` of each sale's latest ingestion per batch.

    Each batch looks up only its own sales in the log, computes their quantity deltas and applies them
    to the report. Both tables are partitioned by day, and only affected partitions are read or
    written. In addition to the six revenue columns, the report has ``last_batch``, the latest batch
    with an ingestion for that SKU and day. Only the first batch and :meth:`rebuild` read the catalog.
    """

    def __init__(self, products: DataFrame, period: Period, base_dir: str) -> None:
        self.products = products.select("sku_id", "price")
        self.period = period
        self.log = PublishedTable(
            products.sparkSession, f"{base_dir}/log", partition_by="orderdate_utc"
        )
        self.report = PublishedTable(
            products.sparkSession, f"{base_dir}/report", partition_by="date_id"
        )

    def apply(self, ingestions: DataFrame, batch: int) -> int:
        """Apply one batch and return the number of report rows rewritten. The first batch publishes the full report.

        Each table tracks its committed batches, so retries are idempotent. After a failure at any
        point, reapplying the same batch performs only the remaining writes.
        """
        report_snapshot = self.report.snapshot()
        if report_snapshot.has_batch(batch):
            return 0
        expected_batch = (
            report_snapshot.last_batch + 1
            if report_snapshot.version
            else self.log.snapshot().last_batch
        )
        if expected_batch not in (None, batch):
            raise ValueError(
                f"Batch {expected_batch} must be applied before batch {batch}"
            )

        incoming = current_sales(
            filter_by_order_date(ingestions, self.period), SALE_VERSION_COLUMNS
        )
        self.log.append(incoming.withColumn("batch", lit(batch)), batch)
        if not report_snapshot.version:
            return self.report.update(
                report_snapshot, self._whole_report(self.log.read()), None, batch
            )

        days = self.log.snapshot().written_partitions()
        refreshed = _apply_deltas(
            self.report.read(report_snapshot, days),
            _compute_deltas(self.log.read(partitions=days), batch),
        )
        rows_written = self.report.update(
            report_snapshot, with_build_time(refreshed), days, batch
        )
        if batch % BATCHES_PER_COMPACTION == 0:
            self._compact_log()
        return rows_written

    def rebuild(self) -> int:
        """Rebuild the report from the log to pick up catalog changes without rereading the raw ingestions."""
        report_snapshot = self.report.snapshot()
        applied_log = self.log.read().where(col("batch") <= report_snapshot.last_batch)
        return self.report.update(
            report_snapshot, self._whole_report(_compacted(applied_log)), replacing=None
        )

    def _whole_report(self, sales: DataFrame) -> DataFrame:
        daily = aggregate_daily_sales(sales, last_batch=F.max("batch"))
        return with_build_time(
            build_report_rows(self.products, daily, self.period.days()).fillna(
                {"last_batch": 0}
            )
        )

    def _compact_log(self) -> None:
        """Compact the log to one row per sale. Older versions are needed only until the report has caught up."""
        snapshot = self.log.snapshot()
        self.log.update(snapshot, _compacted(self.log.read(snapshot)), replacing=None)


def _compacted(sales_log: DataFrame) -> DataFrame:
    return current_sales(sales_log, SALE_VERSION_COLUMNS, batch=F.max("batch"))


def _compute_deltas(sales_log: DataFrame, batch: int) -> DataFrame:
    """Return the quantity delta (``added``) for each SKU and day in the batch. It may be zero or negative."""
    batch_keys = sales_log.where(col("batch") == batch).select(*SALE_KEY)
    versions = join_lookup(
        sales_log, batch_keys, SALE_KEY, "left_semi", nulls_match=True
    )
    sales = current_sales(
        versions, before=latest_struct(["sales"], among=col("batch") < batch)["sales"]
    )
    return aggregate_daily_sales(
        sales.withColumn("sales", zero_if_null("sales") - zero_if_null("before"))
    ).select(
        col("sku_id").cast("string"),
        "date_id",
        col("sales").alias("added"),
        lit(batch).alias("batch"),
    )


def _apply_deltas(report: DataFrame, deltas: DataFrame) -> DataFrame:
    sales = col("sales") + zero_if_null("added")
    return (
        join_lookup(report.drop(INSERT_TIMESTAMP_COL), deltas, ["sku_id", "date_id"])
        .withColumns({"sales": sales, "revenue": col("price") * sales})
        .withColumn("last_batch", coalesce("batch", "last_batch"))
        .drop("added", "batch")
    )


def revenue_incremental_refresh(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Publish the shop's report as of period end, then apply the first week of late data, followed by the rest."""
    shop = Shop(spark, data_dir)
    table = IncrementalReport(
        shop.products, period, new_scratch_path(spark, "refreshed-revenue")
    )
    by_period_end = is_known_as_of(INSERT_TIMESTAMP_COL, period.end)
    by_next_week = is_known_as_of(INSERT_TIMESTAMP_COL, period.end + timedelta(days=7))
    for batch, batch_filter in enumerate(
        [by_period_end, by_next_week & ~by_period_end, ~by_next_week]
    ):
        table.apply(shop.ingestions.where(batch_filter), batch)
    return table.report.read().drop(INSERT_TIMESTAMP_COL)
