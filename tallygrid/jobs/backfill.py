"""Backfill the revenue table for multiple periods in a single pass over the sales data."""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, lit, when

from tallygrid.functions.numeric import zero_if_null
from tallygrid.operators.skew import broadcast_if_small
from tallygrid.period import Period, merge_periods
from tallygrid.plans.report import build_report_rows, with_build_time
from tallygrid.plans.requests import expand_requests, parse_requests
from tallygrid.plans.sales import current_sales, aggregate_daily_sales
from tallygrid.scratch import new_scratch_path
from tallygrid.sinks.published import PublishedTable
from tallygrid.sources.shop import Shop

log = logging.getLogger(__name__)


def backfill(
    products: DataFrame,
    ingestions: DataFrame,
    requests: DataFrame,
    table: PublishedTable,
) -> int:
    """Atomically overwrite the ``period_id`` partitions of ``table`` for all valid requests.

    Malformed requests are logged and skipped. A reversed date range is valid but empty, so it
    deletes that period's existing rows. Periods that are not requested are unchanged. Each day is
    computed once and then joined to every period that contains it.
    """
    periods = _collect_valid_periods(requests)
    spans = merge_periods(periods.values())
    date_filter = reduce(
        or_, (span.contains("orderdate_utc") for span in spans), lit(False)
    )
    days = concat(array().cast("array<date>"), *(span.days() for span in spans))
    report = build_report_rows(
        products.select("sku_id", "price"),
        aggregate_daily_sales(current_sales(ingestions.where(date_filter))),
        days,
    )

    period_days = expand_requests(requests).select("period_id", "date_id")
    period_days = broadcast_if_small(
        period_days, sum(period.day_count for period in periods.values())
    )
    return table.update(
        table.snapshot(),
        with_build_time(report.join(period_days, "date_id")),
        replacing=periods,
    )


def _collect_valid_periods(requests: DataFrame) -> dict[int, Period]:
    """Collect valid periods by ID. Each maps to a table partition, so there are few enough to fit on the driver."""
    periods = {}
    for request in parse_requests(requests).toLocalIterator():
        if request.valid:
            periods[request.period_id] = Period(request.first_day, request.last_day)
        else:
            log.warning(
                "Rejected period %d: both bounds must be real days as YYYY-MM-DD",
                request.period_id,
            )
    return periods


def summarise_backfill(requests: DataFrame, table: PublishedTable) -> DataFrame:
    """Return each request's ``status`` and, if it was built, its row count and totals from ``table``."""
    metrics = {
        "rows_written": count("*"),
        "sales": F.sum("sales"),
        "revenue": F.sum("revenue"),
    }
    totals = (
        table.read()
        .groupBy("period_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        parse_requests(requests)
        .join(totals, "period_id", "left")
        .select(
            "period_id",
            when(col("valid"), "built").otherwise("rejected").alias("status"),
            *(when(col("valid"), zero_if_null(name)).alias(name) for name in metrics),
        )
    )


def revenue_period_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the shop's report for every requested period and return a summary."""
    shop = Shop(spark, data_dir)
    table = PublishedTable(
        spark, new_scratch_path(spark, "revenue-by-period"), partition_by="period_id"
    )
    backfill(shop.products, shop.ingestions, shop.period_requests, table)
    return summarise_backfill(shop.period_requests, table)
