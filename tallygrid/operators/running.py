"""Running aggregates over sequences that are too long for one task.

A window function sorts each key, or the whole table if there is no key, in a single task. This module
uses a parallel prefix scan instead: it splits the sequence into slices, aggregates each slice to one
row, and seeds every slice with the running aggregate of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from tallygrid.functions.numeric import zero_if_null
from tallygrid.operators.skew import HOT_KEY_ROW_THRESHOLD, join_lookup, split_hot_keys
from tallygrid.scratch import checkpoint

# An associative aggregate function (sum, min or max) and its input expression.
RunningAggregate = tuple[Callable[[str], Column], Column]

_VALUES_PER_SLICE = 4096


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_by: Column | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add the named aggregates over the preceding rows of each key. They are null for a key's first row.

    ``slice_by`` must be non-decreasing in ``order_by`` order. For any key, a task processes at most one
    slice, or one row per slice. Pass ``None`` only for keys that are known to be small.
    """

    def apply_window(
        frame: DataFrame,
        partition_cols: Sequence[str],
        order_cols: Sequence[Column | str],
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return frame.withColumns(
            {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )

    inputs = df.withColumns({name: expr for name, (_, expr) in aggregates.items()})
    if slice_by is None:
        return apply_window(inputs, keys, order_by)

    sliced = inputs.withColumn("_slice", slice_by)
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items())
    )
    seed_rows = apply_window(slice_totals, keys, ["_slice"]).withColumn(
        "_is_row", lit(False)
    )
    seeded = sliced.withColumn("_is_row", lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    return (
        apply_window(seeded, [*keys, "_slice"], ["_is_row", *order_by])
        .where("_is_row")
        .drop("_slice", "_is_row")
    )


def with_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` into slices of roughly equal size and add the slice ID as ``range_slice``.

    The result is checkpointed because Spark resamples the range boundaries on each evaluation.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("range_slice", spark_partition_id())
    )


def apply_with_hot_key_slicing(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    transform_fn: Callable[[DataFrame, Column | None], DataFrame],
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Apply ``transform_fn(df, slice_by)`` to regular and hot keys separately, slicing only the hot keys."""
    regular_df, hot_df = split_hot_keys(df, keys, hot_key_threshold)
    result = transform_fn(regular_df, None)
    if hot_df is None:
        return result
    return result.unionByName(
        transform_fn(with_range_slices(hot_df, [*keys, *order_by]), col("range_slice"))
    )


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact weighted percentiles per key, without interpolation.

    ``histogram`` must have one row per key and integer ``value_col``. ``percentiles`` maps output columns
    to integer percentages. Each result is the smallest value whose cumulative weight reaches that
    percentage of the total.
    """
    cumulative = with_preceding_aggregates(
        histogram,
        keys,
        [value_col],
        floor(col(value_col) / _VALUES_PER_SLICE),
        _below=(F.sum, col(weight_col)),
    )
    totals = histogram.groupBy(*keys).agg(F.sum(weight_col).alias("_total"))
    cumulative_weight = zero_if_null("_below") + col(weight_col)
    return (
        join_lookup(cumulative, totals, keys, nulls_match=True)
        .groupBy(*keys)
        .agg(
            *(
                F.min(
                    when(
                        cumulative_weight * 100 >= col("_total") * percent,
                        col(value_col),
                    )
                ).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
