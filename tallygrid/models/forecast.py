"""Forecast each product's units for the week after its history ends.

A product's expected demand is its recent level times its weekday seasonality. Most products have
intermittent demand, though, so the forecast that minimises absolute error lies well below that mean,
often at 0. A correction factor is estimated by backtesting the last week of the history from the
preceding weeks and taking the median actual-to-expected ratio in each expected-demand bucket.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    map_filter,
    map_values,
    percentile_approx,
    sort_array,
    transform_values,
    weekday,
)

from tallygrid.functions.numeric import zero_if_null
from tallygrid.operators.skew import join_lookup
from tallygrid.period import Period
from tallygrid.plans.catalog import build_product_series, explode_daily_units
from tallygrid.scratch import checkpoint
from tallygrid.sources.shop import Shop

DEFAULT_HISTORY_PERIOD = Period(date(2024, 12, 25), date(2025, 1, 28))

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 10
# Weekday seasonality is smoothed with a uniform prior of this many units, so that a few sales cannot dominate it.
PATTERN_PRIOR_UNITS = 40
# Correction factors are shrunk towards 1 by this many pseudo-observations, so that small samples have little effect.
CORRECTION_PRIOR_EXAMPLES = 20


def forecast_week(
    products: DataFrame, ingestions: DataFrame, history: Period
) -> DataFrame:
    """Return ``forecast_units`` and ``actual_units`` for every product on the seven days after ``history``."""
    series = checkpoint(
        build_product_series(
            products, ingestions, Period(history.start, _week_after(history).end)
        )
    )
    backtest = _estimate_demand(
        series, Period(history.start, history.end - timedelta(days=DAYS_PER_WEEK))
    )
    median_ratio = percentile_approx(greatest("units", lit(0)) / col("expected"), 0.5)
    ratio = (median_ratio * count("*") + CORRECTION_PRIOR_EXAMPLES) / (
        count("*") + CORRECTION_PRIOR_EXAMPLES
    )
    corrections = (
        backtest.where(col("expected") > 0).groupBy("size").agg(ratio.alias("ratio"))
    )
    forecast = col("expected") * coalesce("ratio", lit(1.0))
    return join_lookup(_estimate_demand(series, history), corrections, ["size"]).select(
        "sku_id",
        "date_id",
        col("units").alias("actual_units"),
        forecast.alias("forecast_units"),
    )


def _week_after(history: Period) -> Period:
    return Period(
        history.end + timedelta(days=1), history.end + timedelta(days=DAYS_PER_WEEK)
    )


def _sum_map_values(map_col: Column | str) -> Column:
    return aggregate(map_values(map_col), lit(0.0), lambda acc, x: acc + x)


def _estimate_demand(series: DataFrame, history: Period) -> DataFrame:
    """Return actual ``units``, ``expected`` demand and its ``size`` bucket for the week after ``history``."""
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    total_weight = sum(decay**age for age in range(history.day_count)) or 1.0
    # Clip outliers at a cap based on the third-highest day, so that one mistyped quantity cannot distort the forecast.
    outlier_cap = 10 + 2 * greatest(
        get(sort_array(map_values("past"), asc=False), 2), lit(0)
    )
    clipped = transform_values(
        "past", lambda _, units: least(greatest(units, lit(0)), col("ceiling"))
    )
    decayed = transform_values(
        "past", lambda day, units: units * F.pow(decay, datediff(history.last_day, day))
    )
    levels = (
        series.withColumn(
            "past", map_filter("units_by_day", lambda day, _: day <= history.end)
        )
        .withColumn("ceiling", explode(array(outlier_cap)))
        .withColumn("past", clipped)
        .withColumns(
            {
                "level": _sum_map_values(decayed) / total_weight,
                "past_units": _sum_map_values("past"),
            }
        )
    )

    weekday_units = _sum_map_values(
        map_filter("past", lambda day, _: weekday(day) == weekday("date_id"))
    )
    seasonality = (DAYS_PER_WEEK * weekday_units + PATTERN_PRIOR_UNITS) / (
        col("past_units") + PATTERN_PRIOR_UNITS
    )
    return (
        explode_daily_units(levels, _week_after(history))
        .select(
            "sku_id", "date_id", "units", (col("level") * seasonality).alias("expected")
        )
        .withColumn("size", zero_if_null(floor(2 * log2("expected"))))
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_HISTORY_PERIOD
) -> DataFrame:
    """Forecast the shop's demand for the week after the period, using only sales within the period."""
    shop = Shop(spark, data_dir)
    return forecast_week(shop.products, shop.ingestions, period)
