"""Skew-tolerant joins and hot key splitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tallygrid.scratch import materialize

# Keys with more rows than this are considered hot and are split across tasks.
HOT_KEY_ROW_THRESHOLD = 50_000
# Maximum row count for an explicit broadcast, assuming a few hundred bytes per row.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if ``row_count`` is small enough, otherwise a sort-merge join. Assumes narrow rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("merge")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which must have at most one row per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions
    of ``df`` across tasks. It can only split a join that has dedicated shuffles, which is not the
    case when one side has just been aggregated on the same key. Null-safe equality makes Spark
    partition on derived expressions, which gives the join its own shuffles.
    """
    if not nulls_match:
        for key in keys:
            lookup_df = lookup_df.where(col(key).isNotNull())
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int = HOT_KEY_ROW_THRESHOLD
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys, which have more than ``max_rows`` rows.

    This lets a job use its cheapest plan for regular keys and pay for skew handling only where it
    is needed. The second result is ``None`` if no key is hot. Keys are counted by hash to reduce
    shuffle size; a collision can only cause a regular key to be treated as hot.
    """
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    over_threshold = hashed.groupBy("_key_hash").count().where(col("count") > max_rows)
    hot_keys = materialize(over_threshold.select("_key_hash"), "hot-keys")
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return df, None
    hot_keys = broadcast_if_small(hot_keys, hot_key_count)
    regular_df = join_lookup(hashed, hot_keys, ["_key_hash"], "left_anti").drop(
        "_key_hash"
    )
    hot_df = join_lookup(hashed, hot_keys, ["_key_hash"], "left_semi").drop("_key_hash")
    return regular_df, hot_df
