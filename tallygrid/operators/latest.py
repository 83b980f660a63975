"""Deduplicate records by keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct, when

from tallygrid.schemas import INGEST_SEQ_COL, INSERT_TIMESTAMP_COL


def ingestion_recency(
    version_col: Column | str = INSERT_TIMESTAMP_COL,
) -> list[Column | str]:
    """Return ranking columns that prefer the highest version, rank nulls last and break ties by earliest ingestion."""
    return [version_col, bitwise_not(INGEST_SEQ_COL)]


def latest_struct(
    values: Sequence[str],
    recency: Sequence[Column | str] | None = None,
    among: Column | None = None,
) -> Column:
    """Aggregate to a struct with the ``values`` of the row that ranks highest by ``recency``.

    ``among`` is an optional filter on the rows considered. Ties on recency are broken by the values
    themselves, so the result is deterministic.
    """
    rank_cols = [
        col(rank) if isinstance(rank, str) else rank
        for rank in recency or ingestion_recency()
    ]
    candidate = struct(
        *(rank.alias(f"_rank_{i}") for i, rank in enumerate(rank_cols)), *values
    )
    return F.max(candidate if among is None else when(among, candidate))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    recency: Sequence[Column | str] | None = None,
    **measures: Column,
) -> DataFrame:
    """Return one row per key, with the ``values`` of its latest record. Null keys are treated as equal.

    ``measures`` are additional aggregates over all rows of the key. Unlike a window, an aggregation
    is combined map-side, so each task shuffles one row per key regardless of the number of duplicates.
    """
    # Spark uses sort-based aggregation for structs. A leading hash resolves nearly every comparison on
    # the sort prefix, whereas a skewed first key would force full row comparisons.
    sort_prefix = [F.hash(*keys).alias("_key_hash")] if len(keys) > 1 else []
    grouped = df.groupBy(*sort_prefix, *keys).agg(
        latest_struct(values, recency).alias("_latest"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return grouped.select(
        *keys, *(col("_latest")[column].alias(column) for column in values), *measures
    )
