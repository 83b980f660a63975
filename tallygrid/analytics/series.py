"""Per-product time series metrics. Days without sales are treated as 0.

Sales are first aggregated to one value per product and day, so the data per product in later steps
is bounded by the number of days in the period.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lit,
    map_filter,
    map_keys,
    sort_array,
    sqrt,
    transform,
    try_divide,
    unix_date,
    when,
)

from tallygrid.functions.clock import start_of_week
from tallygrid.functions.numeric import total, to_wide_decimal, zero_if_null
from tallygrid.operators.dense import collect_daily_series
from tallygrid.period import JANUARY_2025, Period
from tallygrid.plans.catalog import (
    get_current_prices,
    get_catalog_skus,
    build_product_day_grid,
    build_product_series,
    units_on,
)
from tallygrid.plans.sales import current_sales, daily_sales, filter_by_order_date
from tallygrid.sources.shop import Shop

DAYS_PER_WEEK = 7
# Fitted values smaller than this in magnitude are reported as 0.
EPSILON = 1e-12


def compute_running_revenue(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Compute period-to-date totals and a seven-day moving average (including pre-period days) per product and day."""
    in_period = period.contains("date_id")
    sku_window = Window.partitionBy("sku_id").orderBy("date_id")
    units_to_date = F.sum(when(in_period, col("units"))).over(
        sku_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    units_7d = F.sum("units").over(sku_window.rowsBetween(1 - DAYS_PER_WEEK, 0))
    return (
        build_product_day_grid(
            products, ingestions, period.with_lead_in(DAYS_PER_WEEK - 1)
        )
        .withColumns(
            {"units_to_date": units_to_date, "avg_units_7d": units_7d / DAYS_PER_WEEK}
        )
        .where(in_period)
        .withColumn("revenue_to_date", col("price") * col("units_to_date"))
        .select(
            "sku_id",
            "date_id",
            "units",
            "units_to_date",
            "revenue_to_date",
            "avg_units_7d",
        )
    )


def compute_weekly_growth(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Compute week-over-week unit growth per product for each full Monday-to-Sunday week overlapping the period."""
    week_starts = sorted(
        {day - timedelta(days=day.weekday()) for day in period.dates()}
    )
    full_weeks = Period(
        period.start - timedelta(days=period.start.weekday()),
        period.end + timedelta(days=DAYS_PER_WEEK - 1 - period.end.weekday()),
    )
    weekly_units = (
        current_sales(
            filter_by_order_date(ingestions, full_weeks.with_lead_in(DAYS_PER_WEEK))
        )
        .groupBy("sku_id", start_of_week("orderdate_utc").alias("monday"))
        .agg(F.sum("sales").alias("units"))
        .groupBy("sku_id")
        .agg(collect_daily_series("monday", "units").alias("units_by_day"))
    )
    units_change = col("units") - col("prior_units")
    return (
        get_current_prices(products)
        .join(weekly_units, "sku_id", "left")
        .withColumn("week_start", explode(lit(week_starts).cast("array<date>")))
        .withColumns(
            {
                "units": units_on(col("week_start")),
                "prior_units": units_on(date_sub("week_start", DAYS_PER_WEEK)),
            }
        )
        .select(
            "sku_id",
            "week_start",
            "units",
            "prior_units",
            when(col("prior_units") > 0, units_change / col("prior_units")).alias(
                "growth"
            ),
            (col("price") * units_change).alias("revenue_change"),
        )
    )


def find_zero_streaks(
    products: DataFrame, ingestions: DataFrame, period: Period
) -> DataFrame:
    """Find each product's maximal runs of consecutive zero-unit days within the period.

    Runs are derived from the gaps between non-zero days, so zero-unit days are never materialized.
    """
    sold_days = map_keys(map_filter("units_by_day", lambda _, units: units != 0))
    gap_starts = concat(
        array(period.first_day), transform("sold_days", lambda day: date_add(day, 1))
    )
    gap_ends = concat(
        transform("sold_days", lambda day: date_sub(day, 1)), array(period.last_day)
    )
    return (
        build_product_series(products, ingestions, period)
        .withColumn("sold_days", sort_array(sold_days))
        .select(
            "sku_id",
            inline(arrays_zip(gap_starts, gap_ends)).alias("first_day", "last_day"),
        )
        .withColumn("day_count", datediff("last_day", "first_day") + 1)
        .where(col("day_count") > 0)
        .withColumn("whole_month", col("day_count") == period.day_count)
    )


def find_spikes(
    products: DataFrame,
    ingestions: DataFrame,
    period: Period,
    min_units: int = 10,
    z_threshold: int = 3,
) -> DataFrame:
    """Find product-days with at least ``min_units`` whose z-score against the prior seven days exceeds ``z_threshold``.

    The inequality is squared and cross-multiplied so it is evaluated in exact integer arithmetic.
    """
    prior_window = (
        Window.partitionBy("sku_id").orderBy("day_no").rangeBetween(-DAYS_PER_WEEK, -1)
    )
    units = to_wide_decimal(col("units"))
    prior_sum = zero_if_null("prior_sum")
    scaled_variance = (
        DAYS_PER_WEEK * zero_if_null("prior_squares") - prior_sum * prior_sum
    )
    scaled_deviation = DAYS_PER_WEEK * units - prior_sum
    return (
        daily_sales(ingestions, period.with_lead_in(DAYS_PER_WEEK))
        .join(get_catalog_skus(products), "sku_id")
        .select(
            "sku_id",
            "date_id",
            unix_date("date_id").alias("day_no"),
            col("sales").alias("units"),
        )
        .withColumn("prior_sum", F.sum(units).over(prior_window))
        .withColumn("prior_squares", F.sum(units * units).over(prior_window))
        .where(period.contains("date_id") & (col("units") >= min_units))
        .where(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance)
        )
        .select(
            "sku_id",
            "date_id",
            "units",
            (prior_sum.cast("double") / DAYS_PER_WEEK).alias("prior_mean"),
            (sqrt(scaled_variance) / DAYS_PER_WEEK).alias("prior_stddev"),
        )
    )


def fit_trends(products: DataFrame, ingestions: DataFrame, period: Period) -> DataFrame:
    """Fit a least-squares line to each product's daily units, returning ``slope``, ``mean_units`` and ``r_squared``.

    Days without sales add nothing to the sums, so they need no rows. Time is measured in half days
    from the period's midpoint, which keeps every sum an exact integer.
    """
    num_days = period.day_count
    half_day_offset = 2 * datediff("date_id", period.first_day) - (num_days - 1)
    time_sum_squares = float(num_days * (num_days**2 - 1) // 3)
    units = to_wide_decimal(col("sales"))
    sums = (
        get_catalog_skus(products)
        .join(daily_sales(ingestions, period), "sku_id", "left")
        .groupBy("sku_id")
        .agg(
            total(units).cast("double").alias("units"),
            total(half_day_offset * units).cast("double").alias("moment"),
            (num_days * total(units * units) - total(units) * total(units))
            .cast("double")
            .alias("spread"),
        )
    )
    moment = col("moment")
    fit_stats = {
        "slope": try_divide(2 * moment, lit(time_sum_squares)),
        "mean_units": try_divide("units", lit(num_days)),
        "r_squared": try_divide(
            num_days * moment * moment, time_sum_squares * col("spread")
        ),
    }
    stat_cols = (
        when(F.abs(value) < EPSILON, 0.0).otherwise(value).alias(name)
        for name, value in fit_stats.items()
    )
    return sums.select("sku_id", *stat_cols)


def product_running_revenue(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the shop's month-to-date revenue and moving average of units per product."""
    shop = Shop(spark, data_dir)
    return compute_running_revenue(shop.products, shop.ingestions, period)


def weekly_product_growth(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the shop's week-over-week growth per product."""
    shop = Shop(spark, data_dir)
    return compute_weekly_growth(shop.products, shop.ingestions, period)


def zero_sales_streaks(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the runs of consecutive zero-sales days for the shop's products."""
    shop = Shop(spark, data_dir)
    return find_zero_streaks(shop.products, shop.ingestions, period)


def demand_spikes(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the shop's demand spikes, which may indicate a promotion or an incorrect quantity."""
    shop = Shop(spark, data_dir)
    return find_spikes(shop.products, shop.ingestions, period)


def demand_trend(
    spark: SparkSession, data_dir: str, period: Period = JANUARY_2025
) -> DataFrame:
    """Return the linear demand trend for each of the shop's products."""
    shop = Shop(spark, data_dir)
    return fit_trends(shop.products, shop.ingestions, period)
