"""Frequent itemset mining with exact support counts for baskets of any size.

Itemsets grow one item at a time: those of size k+1 are the frequent pairs among the last items of the
frequent k-itemsets that share a prefix. Infrequent itemsets are pruned before the next level.

Small baskets are exploded into pairs directly, at a bounded cost per item. For oversized baskets that
cost is quadratic, and nearly all of their pairs occur nowhere else. Prefix filtering
(Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning", 2006)
avoids it: a pair that shares ``s`` baskets also shares one that is not among the ``s - 1`` largest
of either item. An item's largest baskets are therefore skipped during candidate generation and only
probed for the candidates generated from other baskets.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tallygrid.operators.skew import join_lookup
from tallygrid.scratch import materialize
from tallygrid.session import get_shuffle_partitions

# Maximum number of items paired with each other within a single row.
BLOCK_SIZE = 128


def frequent_sets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    block_size: int = BLOCK_SIZE,
    **measures: Column,
) -> Iterator[DataFrame]:
    """Yield, for each size from 2 to ``max_size``, the itemsets found in at least ``min_support`` baskets.

    ``basket_items`` must contain distinct, non-null ``(basket, item)`` rows and is read several times.
    Each result has the items in ascending order as ``item_1`` to ``item_<size>``, the support count
    ``baskets``, and any ``measures`` aggregated over those baskets. Measures may reference ``n_items``,
    the number of items paired in each basket.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("basket_size"))
    oversized = materialize(
        basket_sizes.where(col("basket_size") > block_size), "oversized-baskets"
    )
    has_oversized = not oversized.isEmpty()
    basket_items = join_lookup(basket_items, oversized, ["basket"])

    for size in range(2, max_size + 1):
        item_cols = [f"item_{position}" for position in range(1, size + 1)]
        prefix = item_cols[:-2]
        occurrences = _pairs_in_small_baskets(
            basket_items.where(col("basket_size").isNull()), prefix
        )
        if has_oversized:
            oversized_items = basket_items.where(col("basket_size").isNotNull())
            occurrences = _add_oversized_basket_pairs(
                occurrences, oversized_items, prefix, min_support, block_size
            )
        occurrences = occurrences.withColumnsRenamed(
            {"low": item_cols[-2], "high": item_cols[-1]}
        )
        grouped = occurrences.withColumn(
            "n_items", coalesce("basket_size", "n_items")
        ).groupBy(*item_cols)
        counts = grouped.agg(
            count("*").alias("baskets"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        frequent = materialize(
            counts.where(col("baskets") >= min_support), "frequent-sets"
        )
        yield frequent
        if size < max_size:
            retained = join_lookup(
                occurrences.drop("n_items"),
                frequent.select(*item_cols),
                item_cols,
                "left_semi",
            )
            basket_items = materialize(
                retained.withColumnRenamed(item_cols[-1], "item"), "set-members"
            )


def frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    block_size: int = BLOCK_SIZE,
    **measures: Column,
) -> DataFrame:
    """Return the pairs ``item_1 < item_2`` found in at least ``min_support`` baskets, with their support counts."""
    return next(frequent_sets(basket_items, min_support, 2, block_size, **measures))


def _pairs_in_small_baskets(
    basket_items: DataFrame, prefix: Sequence[str]
) -> DataFrame:
    blocks = basket_items.groupBy(*prefix, "basket", "basket_size").agg(
        collect_list("item").alias("lows")
    )
    return _explode_pairs(
        blocks.where(F.size("lows") > 1).withColumn("highs", col("lows")), prefix
    )


def _explode_pairs(blocks: DataFrame, prefix: Sequence[str]) -> DataFrame:
    """Explode each row's bounded ``lows`` and ``highs`` arrays into pairs with ``low < high``."""
    return (
        blocks.withColumn("n_items", F.size("lows"))
        .withColumn("low", explode("lows"))
        .select(
            *prefix,
            "basket",
            "basket_size",
            "n_items",
            "low",
            explode("highs").alias("high"),
        )
        .where(col("low") < col("high"))
    )


def _add_oversized_basket_pairs(
    small_basket_pairs: DataFrame,
    basket_items: DataFrame,
    prefix: Sequence[str],
    min_support: int,
    block_size: int,
) -> DataFrame:
    """Union ``small_basket_pairs`` with every occurrence of a candidate pair in an oversized basket."""
    join_keys = [*prefix, "basket", "item"]
    # Spark applies the rank limit before the shuffle, so a frequent item does not skew a single task.
    size_window = Window.partitionBy(*prefix, "item").orderBy(
        desc("basket_size"), "basket"
    )
    ranked = basket_items.withColumn("rank", row_number().over(size_window))
    deferred = materialize(
        ranked.where(col("rank") < min_support).drop("rank"), "deferred-members"
    )

    remaining = basket_items.join(deferred, join_keys, "left_anti")
    pairs = materialize(
        small_basket_pairs.unionByName(_pairs_in_tiles(remaining, prefix, block_size)),
        "proposed",
    )
    candidates = pairs.select(*prefix, "low", "high").distinct()

    deferred_baskets = deferred.groupBy(*prefix, "item").agg(
        collect_list("basket").alias("baskets")
    )
    candidate_items = candidates.withColumn("item", explode(array("low", "high")))
    other_item = when(col("item") == col("low"), col("high")).otherwise(col("low"))
    probes = join_lookup(
        candidate_items, deferred_baskets, [*prefix, "item"], "inner"
    ).select(
        *prefix,
        "low",
        "high",
        other_item.alias("item"),
        explode("baskets").alias("basket"),
    )
    # Deduplicate, because a basket deferred for both items matches once per item.
    matched_pairs = (
        join_lookup(probes, basket_items, join_keys, "inner").drop("item").distinct()
    )
    return pairs.unionByName(matched_pairs, allowMissingColumns=True)


def _pairs_in_tiles(
    basket_items: DataFrame, prefix: Sequence[str], block_size: int
) -> DataFrame:
    """Generate pairs from prefix-filtered oversized baskets, in bounded tiles distributed across all partitions."""
    group_keys = [*prefix, "basket", "basket_size"]
    block_counts = basket_items.groupBy(*group_keys).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    replicated_blocks = (
        join_lookup(basket_items, block_counts, group_keys)
        .groupBy(
            *group_keys, "blocks", pmod(xxhash64("item"), col("blocks")).alias("block")
        )
        .agg(collect_list("item").alias("items"))
        .select(
            *group_keys,
            "items",
            "block",
            explode(sequence(lit(0), col("blocks") - 1)).alias("other"),
        )
    )
    tile_keys = [*group_keys, "low_block", "high_block"]
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    lows = replicated_blocks.toDF(
        *group_keys, "lows", "low_block", "high_block"
    ).repartition(num_partitions, *tile_keys)
    highs = replicated_blocks.toDF(
        *group_keys, "highs", "high_block", "low_block"
    ).repartition(num_partitions, *tile_keys)
    return _explode_pairs(lows.join(highs, tile_keys), prefix)
