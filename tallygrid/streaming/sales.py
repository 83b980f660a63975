"""Incrementally maintain current sales, the revenue table and a quantity change feed from the ingestion stream."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallygrid.functions.numeric import checked_sum, zero_if_null
from tallygrid.history.versions import find_value_changes
from tallygrid.operators.latest import latest_struct
from tallygrid.operators.running import apply_with_hot_key_slicing
from tallygrid.operators.skew import HOT_KEY_ROW_THRESHOLD
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.report import build_report_rows
from tallygrid.plans.sales import (
    SALE_VERSION_COLUMNS,
    current_sales,
    filter_by_order_date,
    aggregate_daily_sales,
)
from tallygrid.schemas import INGEST_SEQ_COL, SALE_KEY
from tallygrid.scratch import new_scratch_path
from tallygrid.sinks.log_table import LogTable
from tallygrid.sinks.published import PublishedTable, collect_partition_values
from tallygrid.sources.shop import Shop
from tallygrid.streaming.runner import StreamJob, replay_tables


class CurrentSales(StreamJob):
    """Maintains the latest version of each sale. Batches may arrive out of order."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.table = LogTable(
            spark,
            f"{job_dir}/sales",
            partial(current_sales, values=SALE_VERSION_COLUMNS),
            "orderdate_utc",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def beside_stored(
        self, batch_id: int, batch_df: DataFrame | None = None
    ) -> DataFrame:
        """Union a committed batch's rows, flagged as ``arriving``, with the previous version of each affected sale.

        ``batch_df`` defaults to the batch's latest version of each sale. The table has already stored exactly
        those rows, so they also provide the partitions and keys to look up without rescanning the batch.
        """
        latest_df, previous_snapshot = self.table.read_batch(batch_id)
        arriving = (latest_df if batch_df is None else batch_df).select(
            *SALE_KEY, *SALE_VERSION_COLUMNS, lit(True).alias("arriving")
        )
        if not previous_snapshot.version:
            return arriving
        stored = self.table.read_keys(
            latest_df,
            SALE_KEY,
            collect_partition_values(latest_df, "orderdate_utc"),
            previous_snapshot,
        )
        return stored.withColumn("arriving", lit(False)).unionByName(arriving)


class LiveReport(StreamJob):
    """Maintains the revenue table as a product catalog plus sales deltas per SKU and day.

    On read, the deltas are applied to the grid of catalog products and dates. Readers see a complete,
    zero-filled report after every batch, while each batch writes only the SKU-days it affects.
    """

    def __init__(self, products: DataFrame, period: Period, job_dir: str) -> None:
        super().__init__(products.sparkSession, job_dir)
        self.products = products.select("sku_id", "price")
        self.period = period
        self.catalog = PublishedTable(self.spark, f"{job_dir}/catalog")
        self.cells = LogTable(self.spark, f"{job_dir}/cells", _sum_sales_by_sku_day)
        self.current = CurrentSales(self.spark, job_dir)

    def prepare(self, ingestions: DataFrame) -> DataFrame:
        return filter_by_order_date(ingestions, self.period)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.catalog.exists():
            self.publish_catalog()
        # Upsert the sales first, because the deltas are derived from the rows stored for this batch.
        self.current.apply(batch_df, batch_id)
        if self.cells.log.snapshot().has_batch(batch_id):
            return
        sales = current_sales(
            self.current.beside_stored(batch_id),
            before=latest_struct(["sales"], among=~col("arriving")),
        )
        deltas = sales.withColumn(
            "sales", zero_if_null("sales") - zero_if_null("before.sales")
        ).where("sales != 0")
        self.cells.upsert(aggregate_daily_sales(deltas), batch_id)

    def publish_catalog(self) -> int:
        """Replace the report's catalog with this job's products. Runs on the first batch; call again to refresh it."""
        return self.catalog.replace(self.products)

    def result(self) -> DataFrame:
        return build_report_rows(
            self.catalog.read(), self.cells.read(), self.period.days()
        )


def _sum_sales_by_sku_day(movements: DataFrame) -> DataFrame:
    return movements.groupBy("sku_id", "date_id").agg(
        checked_sum("sales").alias("sales")
    )


class ChangeFeed(StreamJob):
    """Appends a change record whenever a sale's quantity changes, so that consumers can sum ``delta`` for totals.

    Batches must be processed in ingestion order for the feed to be independent of batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        hot_key_rows: int = HOT_KEY_ROW_THRESHOLD,
    ) -> None:
        super().__init__(spark, job_dir)
        self.feed = PublishedTable(spark, f"{job_dir}/feed")
        self.current = CurrentSales(spark, job_dir)
        self.hot_key_rows = hot_key_rows

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Upsert the sales first, because the rows stored for this batch provide the keys to look up.
        self.current.apply(batch_df, batch_id)
        if not self.feed.snapshot().has_batch(batch_id):
            versions = self.current.beside_stored(batch_id, batch_df)
            # Each sale has at most one stored version, so hot keys can be detected from the arriving rows alone.
            stored = versions.where("NOT arriving")
            arriving = versions.where("arriving")
            changes = apply_with_hot_key_slicing(
                arriving,
                SALE_KEY,
                [INGEST_SEQ_COL],
                partial(_build_change_records, stored),
                self.hot_key_rows,
            )
            self.feed.append(changes, batch_id)

    def result(self) -> DataFrame:
        return self.feed.read()


_FEED_ORDER = ("arriving", INGEST_SEQ_COL)


def _build_change_records(
    stored: DataFrame, arriving: DataFrame, slice_by: Column | None
) -> DataFrame:
    # When the arriving rows are sliced, stored versions get a null slice, which sorts first.
    versions = arriving.unionByName(stored, allowMissingColumns=True)
    previous_version = col("replaced")
    return (
        find_value_changes(versions, SALE_KEY, "sales", _FEED_ORDER, slice_by)
        .where("arriving")
        .select(
            INGEST_SEQ_COL,
            *SALE_KEY,
            when(previous_version.isNull(), "insert")
            .otherwise("update")
            .alias("change_type"),
            previous_version["sales"].alias("old_sales"),
            col("sales").alias("new_sales"),
            (zero_if_null("sales") - zero_if_null(previous_version["sales"])).alias(
                "delta"
            ),
        )
    )


def stream_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shop's ingestions into a table of current sales."""
    return replay_tables(
        CurrentSales(spark, new_scratch_path(spark, "current-sales")),
        Shop(spark, data_dir).ingestions,
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Stream the shop's ingestions into its revenue table."""
    shop = Shop(spark, data_dir)
    return replay_tables(
        LiveReport(shop.products, period, new_scratch_path(spark, "live-report")),
        shop.ingestions,
    )


def stream_sales_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shop's ingestions into a feed of quantity changes."""
    return replay_tables(
        ChangeFeed(spark, new_scratch_path(spark, "change-feed")),
        Shop(spark, data_dir).ingestions,
    )
