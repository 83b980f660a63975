"""Market basket analysis: product pair affinity and frequent itemsets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_distinct, lit

from tallygrid.baskets.contents import count_baskets_per_item, basket_members
from tallygrid.operators.itemsets import frequent_pairs, frequent_sets
from tallygrid.operators.skew import join_lookup
from tallygrid.sources.shop import Shop


def count_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent pairs ``sku_a < sku_b`` with the counts ``shared_baskets``, ``baskets_a`` and ``baskets_b``."""
    pairs = frequent_pairs(basket_items, min_baskets).toDF(
        "sku_a", "sku_b", "shared_baskets"
    )
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs,
            count_baskets_per_item(basket_items).toDF(f"sku_{side}", f"baskets_{side}"),
            [f"sku_{side}"],
        )
    return pairs


def compute_pair_affinity(ingestions: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute lift and confidence in both directions for SKU pairs found in at least ``min_baskets`` baskets."""
    basket_items = basket_members(ingestions)
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    count_ab, count_a, count_b = (
        col(name).cast("double")
        for name in ("shared_baskets", "baskets_a", "baskets_b")
    )
    return count_frequent_pairs(basket_items, min_baskets).select(
        "sku_a",
        "sku_b",
        "shared_baskets",
        (count_ab / count_a).alias("confidence_ab"),
        (count_ab / count_b).alias("confidence_ba"),
        (count_ab * total_baskets / (count_a * count_b)).alias("lift"),
    )


def find_frequent_itemsets(
    ingestions: DataFrame, min_baskets: int = 5, min_size: int = 3, max_size: int = 5
) -> DataFrame:
    """Return the frequent itemsets in the size range, each as comma-separated SKU ids in ascending order."""
    itemsets_by_size = enumerate(
        frequent_sets(basket_members(ingestions), min_baskets, max_size), start=2
    )
    itemset_dfs = (
        itemsets.select(
            concat_ws(",", *itemsets.columns[:size]).alias("skus"),
            lit(size).alias("set_size"),
            col("baskets").alias("basket_count"),
        )
        for size, itemsets in itemsets_by_size
        if size >= min_size
    )
    return reduce(DataFrame.unionByName, itemset_dfs)


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confidence and lift for the shop's frequently co-purchased product pairs."""
    return compute_pair_affinity(Shop(spark, data_dir).ingestions)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's frequent itemsets of three to five products."""
    return find_frequent_itemsets(Shop(spark, data_dir).ingestions)
