"""Calendar generation and densification of sparse time series."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    explode,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
)

from tallygrid.operators.skew import join_lookup
from tallygrid.period import Period
from tallygrid.session import get_shuffle_partitions

LayoutTransform = Callable[[DataFrame], DataFrame]


def build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Return one ``date_id`` row per day of the period."""
    return spark.range(period.day_count, numPartitions=1).select(
        date_add(period.first_day, col("id").cast("int")).alias("date_id")
    )


def collect_daily_series(date_col: Column | str, value_col: Column | str) -> Column:
    """Aggregate rows into a date-to-value map. Dates must be unique, so the date range bounds the map size."""
    # Sort so that retried tasks produce identical rows, which round-robin repartitioning relies on.
    return map_from_entries(sort_array(collect_list(struct(date_col, value_col))))


def spread_evenly(rows: DataFrame) -> DataFrame:
    """Repartition evenly before a fan-out. Spark would otherwise size the tasks from the small input."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession))


def fill_missing_days(
    entities: DataFrame,
    daily: DataFrame,
    keys: Sequence[str],
    days: Column,
    layout_fn: LayoutTransform = spread_evenly,
) -> DataFrame:
    """Return one row per ``entities`` row and day (``date_id``), with the matching measures from ``daily``.

    ``daily`` must have at most one row per key and ``date_id``. Its other columns are the measures,
    which are null on missing days. ``entities`` may contain duplicate keys, and null keys never
    match. ``days`` is an array of dates.

    The join and the partitioning by ``layout_fn`` both run before the days are exploded, so the
    dense result is never shuffled.
    """
    measure_cols = [
        column for column in daily.columns if column not in (*keys, "date_id")
    ]
    series = daily.groupBy(*keys).agg(
        collect_daily_series("date_id", struct(*measure_cols)).alias("_series")
    )
    return (
        layout_fn(join_lookup(entities, series, keys))
        .withColumn("date_id", explode(days))
        .withColumn("_day", try_element_at("_series", col("date_id")))
        .select(*entities.columns, "date_id", "_day.*")
    )
