"""Approximate aggregations using mergeable sketches, which shuffle kilobytes of state instead of every key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from tallygrid.operators.dense import build_calendar
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.catalog import get_priced_sales
from tallygrid.plans.sales import has_order_id, filter_by_order_date
from tallygrid.sources.shop import Shop

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
_WEEK_LOOKBACK_DAYS = 6


def estimate_orders(ingestions: DataFrame, period: Period) -> DataFrame:
    """Estimate daily, trailing seven-day and period-to-date distinct order counts.

    HyperLogLog ignores duplicates, so the raw ingestions need no deduplication. One sketch is
    built per day, and the longer windows are unions of those sketches.
    """
    daily_sketches = (
        filter_by_order_date(ingestions, period.with_lead_in(_WEEK_LOOKBACK_DAYS))
        .where(has_order_id())
        .groupBy("orderdate_utc")
        .agg(hll_sketch_agg("order_id", HLL_PRECISION).alias("sketch"))
    )
    age_days = datediff("date_id", "orderdate_utc")

    def estimate_order_count(in_window: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(when(in_window, col("sketch"))))

    order_counts = (
        daily_sketches.withColumn("date_id", explode(period.days()))
        .where(age_days >= 0)
        .groupBy("date_id")
        .agg(
            estimate_order_count(age_days == 0).alias("day_orders"),
            estimate_order_count(age_days <= _WEEK_LOOKBACK_DAYS).alias("week_orders"),
            estimate_order_count(period.contains("orderdate_utc")).alias(
                "month_orders"
            ),
        )
    )
    return (
        build_calendar(ingestions.sparkSession, period)
        .join(order_counts, "date_id", "left")
        .fillna(0)
    )


def estimate_basket_values(
    products: DataFrame,
    ingestions: DataFrame,
    period: Period,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate daily basket value percentiles from priced lines with a positive quantity."""
    baskets = (
        get_priced_sales(products, ingestions.where(has_order_id()), period)
        .where((col("sales") > 0) & col("price").isNotNull())
        .groupBy("order_id", col("orderdate_utc").alias("date_id"))
        .agg(F.sum(col("price") * col("sales")).alias("value"))
    )
    daily_stats = baskets.groupBy("date_id").agg(
        count("*").alias("basket_count"),
        percentile_approx(
            "value", [percent / 100 for percent in percentiles], PERCENTILE_ACCURACY
        ).alias("values"),
    )
    estimates = inline(arrays_zip(lit(list(percentiles)), "values")).alias(
        "percentile", "basket_value"
    )
    return daily_stats.select("*", estimates).select(
        "date_id", "percentile", "basket_count", "basket_value"
    )


def find_hot_skus(ingestions: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return the SKUs that account for at least ``1 / inverse_support`` of the raw ingestions.

    A frequent-items sketch yields at most ``inverse_support`` candidates with no false negatives. A second
    pass counts only those candidates, removing false positives without grouping by every SKU.
    """
    sku_rows = ingestions.where(col("sku_id").isNotNull()).select("sku_id")
    candidates = sku_rows.freqItems(["sku_id"], support=1 / inverse_support).first()[0]
    is_candidate = expr(f"sku_id IN ({', '.join(map(str, candidates)) or 'NULL'})")
    counts = sku_rows.groupBy(when(is_candidate, col("sku_id")).alias("sku_id")).agg(
        count("*").alias("est_rows")
    )
    candidate_counts = collect_list(struct("sku_id", "est_rows"))
    return (
        counts.agg(
            candidate_counts.alias("counts"), F.sum("est_rows").alias("total_rows")
        )
        .select(inline("counts"), "total_rows")
        .where(
            col("sku_id").isNotNull()
            & (col("est_rows") * inverse_support >= col("total_rows"))
        )
    )


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Estimate the shop's distinct orders per day, trailing week and month to date."""
    return estimate_orders(Shop(spark, data_dir).ingestions, period)


def approx_basket_value_quantiles(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Estimate the median and upper percentiles of the shop's basket values."""
    shop = Shop(spark, data_dir)
    return estimate_basket_values(shop.products, shop.ingestions, period)


def approx_hot_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot SKUs in the shop's ingestions, whether caused by high sales or excessive resends."""
    return find_hot_skus(Shop(spark, data_dir).ingestions)
