"""Monitor the ingestion stream for volume, retry storms and sales of unknown SKUs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    unix_micros,
    window,
)

from tallygrid.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    seconds_since_midnight,
    time_bucket,
    utc_day,
)
from tallygrid.operators.skew import join_lookup
from tallygrid.plans.catalog import drop_null_skus
from tallygrid.plans.sales import has_order_id
from tallygrid.schemas import SALE_KEY, INSERT_TIMESTAMP_COL
from tallygrid.scratch import new_scratch_path
from tallygrid.sinks.log_table import LogTable
from tallygrid.sinks.published import PublishedTable
from tallygrid.sources.shop import Shop
from tallygrid.streaming.runner import StreamJob, replay_tables

# Sentinel for catalog rows with a null timestamp, which are treated as listed before every sale.
_MIN_BIGINT = -(2**63)


class FeedMonitor(StreamJob):
    """Counts total, late and incomplete rows in one-hour windows that slide every 15 minutes.

    Windows are never evicted from Spark's state store, which grows by 96 small rows per day.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str, late_days: int = 2) -> None:
        super().__init__(spark, job_dir)
        self.table = PublishedTable(spark, f"{job_dir}/windows")
        self.late_days = late_days

    def prepare(self, ingestions: DataFrame) -> DataFrame:
        is_late = (
            datediff(utc_day(INSERT_TIMESTAMP_COL), "orderdate_utc") >= self.late_days
        )
        is_incomplete = greatest(
            *(col(column).isNull() for column in (*SALE_KEY, "sales"))
        )
        return ingestions.groupBy(
            window(INSERT_TIMESTAMP_COL, "1 hour", "15 minutes")["start"].alias(
                "window_start"
            )
        ).agg(
            count("*").alias("ingestions"),
            count_if(is_late).alias("late_rows"),
            count_if(is_incomplete).alias("incomplete_rows"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counts only increase, so taking the maximum is idempotent. Replayed batches are not
        # skipped, because Spark commits its state only when the rows are consumed.
        max_counts = [
            F.max(column).alias(column)
            for column in batch_df.columns
            if column != "window_start"
        ]
        self.table.merge(
            batch_df, lambda windows: windows.groupBy("window_start").agg(*max_counts)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class OrderBursts(StreamJob):
    """Detects bursts by sessionizing each order's ingestions with a maximum gap of ``max_pause_seconds``.

    Each batch appends its own sessions (runs), split at midnight, and these are merged across batches
    and days on read. Rows are pre-aggregated into time buckets no longer than the maximum gap, so even
    a retry storm produces only a few dozen rows per order per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        max_pause_seconds: int = 30 * SECONDS_PER_MINUTE,
        min_rows: int = 5,
    ) -> None:
        super().__init__(spark, job_dir)
        self.table = LogTable(spark, f"{job_dir}/runs", self._runs_within_days)
        self.max_pause_seconds = max_pause_seconds
        self.min_rows = min_rows

    def prepare(self, ingestions: DataFrame) -> DataFrame:
        return ingestions.where(
            has_order_id() & col(INSERT_TIMESTAMP_COL).isNotNull()
        ).select(
            "order_id",
            utc_day(INSERT_TIMESTAMP_COL).alias("day"),
            col(INSERT_TIMESTAMP_COL).alias("first_stamp"),
            col(INSERT_TIMESTAMP_COL).alias("last_stamp"),
            lit(1).cast("bigint").alias("ingestions"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        has_min_rows = col("ingestions") >= self.min_rows
        near_day_start = (
            seconds_since_midnight("first_stamp", "day") <= self.max_pause_seconds
        )
        near_day_end = (
            seconds_since_midnight("last_stamp", "day")
            >= SECONDS_PER_DAY - self.max_pause_seconds
        )
        bursts = self._join_runs(
            self.table.read().where(has_min_rows | near_day_start | near_day_end),
            ["order_id"],
        )
        return bursts.where(has_min_rows & (col("first_stamp") < col("last_stamp")))

    def _runs_within_days(self, runs: DataFrame) -> DataFrame:
        bucketed_runs = runs.withColumn(
            "slot", time_bucket("first_stamp", self.max_pause_seconds)
        )
        return self._join_runs(
            _merge_runs(bucketed_runs, ["order_id", "day", "slot"]), ["order_id", "day"]
        )

    def _join_runs(self, runs: DataFrame, keys: list[str]) -> DataFrame:
        """Merge runs with the same key that overlap or are at most ``max_pause_seconds`` apart."""
        window_spec = Window.partitionBy(*keys).orderBy("first_stamp")
        max_previous_end = F.max("last_stamp").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_run = (
            micros_between(max_previous_end, "first_stamp")
            > self.max_pause_seconds * MICROS_PER_SECOND
        )
        numbered_runs = runs.withColumn("breaks", is_new_run).withColumn(
            "run_no", count_if("breaks").over(window_spec)
        )
        return _merge_runs(numbered_runs, [*keys, "run_no"]).drop("run_no")


def _merge_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    return runs.groupBy(*keys).agg(
        F.min("first_stamp").alias("first_stamp"),
        F.max("last_stamp").alias("last_stamp"),
        F.sum("ingestions").alias("ingestions"),
    )


class UnknownSkuAlerts(StreamJob):
    """Alerts on sales whose SKU is still missing from the catalog ``grace_seconds`` after their ingestion.

    A SKU's earliest listing time can only decrease, so a matched sale stays matched and only unmatched
    sales are stored. They are rechecked on read, so a late-arriving catalog row retracts their alerts,
    and compaction then removes them permanently.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, grace_seconds: int = SECONDS_PER_DAY
    ) -> None:
        super().__init__(spark, job_dir)
        self.listings = LogTable(spark, f"{job_dir}/listings", _earliest_listings)
        self.unmatched = LogTable(spark, f"{job_dir}/unmatched", self._without_listing)
        self.grace_seconds = grace_seconds

    def prepare(self, products: DataFrame, ingestions: DataFrame) -> DataFrame:
        listings = drop_null_skus(products).select(
            "sku_id", INSERT_TIMESTAMP_COL, lit(False).alias("is_sale")
        )
        return listings.unionByName(
            ingestions.select(
                "sku_id", INSERT_TIMESTAMP_COL, lit(True).alias("is_sale")
            ).dropna()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        listed_at = coalesce(unix_micros(INSERT_TIMESTAMP_COL), lit(_MIN_BIGINT)).alias(
            "listed_at"
        )
        self.listings.upsert(
            batch_df.where(~col("is_sale")).select("sku_id", listed_at), batch_id
        )
        self.unmatched.upsert(batch_df.where("is_sale").drop("is_sale"), batch_id)

    def result(self) -> DataFrame:
        by_sku_day = self.unmatched.read().groupBy(
            "sku_id", utc_day(INSERT_TIMESTAMP_COL).alias("alert_day")
        )
        return by_sku_day.agg(
            count("*").alias("ingestions"),
            F.min(INSERT_TIMESTAMP_COL).alias("first_stamp"),
        )

    def _without_listing(self, sales: DataFrame) -> DataFrame:
        deadline = (
            unix_micros(INSERT_TIMESTAMP_COL) + self.grace_seconds * MICROS_PER_SECOND
        )
        joined_df = join_lookup(sales, self.listings.read(), ["sku_id"])
        return joined_df.where(
            col("listed_at").isNull() | (col("listed_at") > deadline)
        ).drop("listed_at")


def _earliest_listings(listings: DataFrame) -> DataFrame:
    return listings.groupBy("sku_id").agg(F.min("listed_at").alias("listed_at"))


def stream_ingestion_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shop's ingestions and return sliding-window health metrics."""
    return replay_tables(
        FeedMonitor(spark, new_scratch_path(spark, "feed-monitor")),
        Shop(spark, data_dir).ingestions,
    )


def stream_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shop's ingestions and return the detected retry storms."""
    return replay_tables(
        OrderBursts(spark, new_scratch_path(spark, "order-bursts")),
        Shop(spark, data_dir).ingestions,
    )


def stream_unknown_sku_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shop's catalog and ingestions, and return alerts for SKUs still unlisted a day after a sale."""
    shop = Shop(spark, data_dir)
    return replay_tables(
        UnknownSkuAlerts(spark, new_scratch_path(spark, "sku-alerts")),
        shop.products,
        shop.ingestions,
    )
