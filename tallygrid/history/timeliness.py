"""Ingestion lag metrics and outage detection for the sales feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    floor,
    lit,
    when,
)

from tallygrid.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    seconds_since_midnight,
    time_bucket,
)
from tallygrid.functions.numeric import total
from tallygrid.operators.running import with_preceding_aggregates, exact_percentiles
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.sales import filter_by_order_date
from tallygrid.schemas import SALE_KEY, INSERT_TIMESTAMP_COL
from tallygrid.scratch import checkpoint, materialize
from tallygrid.sources.shop import Shop

_BUCKETS_PER_SLICE = 4096


def profile_ingestion_lag(
    ingestions: DataFrame, period: Period, late_seconds: int = 2 * SECONDS_PER_DAY
) -> DataFrame:
    """Compute exact lag statistics per order date, in seconds from 00:00 UTC to each sale's first ingestion."""
    histogram = checkpoint(
        filter_by_order_date(ingestions, period)
        .where(col(INSERT_TIMESTAMP_COL).isNotNull())
        .groupBy(*SALE_KEY)
        .agg(
            seconds_since_midnight(F.min(INSERT_TIMESTAMP_COL), "orderdate_utc").alias(
                "lag"
            )
        )
        .groupBy(col("orderdate_utc").alias("date_id"), "lag")
        .count()
    )
    counts = histogram.groupBy("date_id").agg(
        F.sum("count").alias("sale_count"),
        total(when(col("lag") >= late_seconds, col("count"))).alias("late_count"),
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    return counts.join(
        exact_percentiles(histogram, ["date_id"], "lag", "count", percentiles),
        "date_id",
    )


def find_outages(
    ingestions: DataFrame, min_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find ingestion gaps of at least ``min_seconds`` and count the rows in the ``min_seconds`` after each.

    Such a gap cannot fit within one time bucket of that length, so only each bucket's first and
    last timestamps need sorting, not the whole table.
    """
    timestamps = ingestions.where(col(INSERT_TIMESTAMP_COL).isNotNull()).select(
        INSERT_TIMESTAMP_COL,
        time_bucket(INSERT_TIMESTAMP_COL, min_seconds).alias("slot"),
    )
    buckets = timestamps.groupBy("slot").agg(
        F.min(INSERT_TIMESTAMP_COL).alias("gap_end"),
        F.max(INSERT_TIMESTAMP_COL).alias("last_stamp"),
    )
    slice_by = floor(col("slot") / _BUCKETS_PER_SLICE)
    candidate_gaps = with_preceding_aggregates(
        checkpoint(buckets),
        [],
        ["slot"],
        slice_by,
        gap_start=(F.max, col("last_stamp")),
    )
    gap_micros = micros_between("gap_start", "gap_end")
    min_micros = min_seconds * MICROS_PER_SECOND
    gaps = candidate_gaps.where(gap_micros >= min_micros).select(
        "gap_start",
        "gap_end",
        call_function("div", gap_micros, lit(MICROS_PER_SECOND)).alias("gap_seconds"),
        explode(array("slot", col("slot") + 1)).alias("slot"),
    )
    return (
        timestamps.join(materialize(gaps, "outages"), "slot")
        .where(
            micros_between("gap_end", INSERT_TIMESTAMP_COL).between(0, min_micros - 1)
        )
        .groupBy("gap_start", "gap_end", "gap_seconds")
        .agg(count("*").alias("catch_up_rows"))
    )


def ingestion_lag_profile(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return daily statistics on the time to first ingestion of the shop's sales."""
    return profile_ingestion_lag(Shop(spark, data_dir).ingestions, period)


def ingestion_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps of an hour or more in the shop's sales ingestion."""
    return find_outages(Shop(spark, data_dir).ingestions)
