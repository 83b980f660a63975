"""Connected components and PageRank on the product co-purchase graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallygrid.baskets.affinity import count_frequent_pairs
from tallygrid.baskets.contents import basket_members
from tallygrid.operators.graph import connected_components, page_rank
from tallygrid.operators.itemsets import frequent_pairs
from tallygrid.operators.skew import join_lookup
from tallygrid.scratch import checkpoint
from tallygrid.sources.shop import Shop


def cluster_products(
    ingestions: DataFrame, min_baskets: int = 2, inverse_min_jaccard: int = 20
) -> DataFrame:
    """Label each sold SKU with its connected component's ``group_id`` (the lowest SKU) and ``group_size``.

    Two SKUs have an edge if they share at least ``min_baskets`` baskets and their Jaccard similarity
    is at least ``1 / inverse_min_jaccard``. This prevents a best seller from connecting the whole graph.
    """
    basket_items = basket_members(ingestions)
    shared_baskets = col("shared_baskets")
    edges = (
        count_frequent_pairs(basket_items, min_baskets)
        .where(
            shared_baskets * inverse_min_jaccard
            >= col("baskets_a") + col("baskets_b") - shared_baskets
        )
        .select(col("sku_a").alias("source"), col("sku_b").alias("target"))
    )
    components = checkpoint(
        connected_components(checkpoint(edges)).withColumnRenamed("node", "sku_id")
    )
    component_stats = components.groupBy("component").agg(
        F.min("sku_id").alias("lowest"), count("*").alias("size")
    )
    return (
        basket_items.select(col("item").alias("sku_id"))
        .distinct()
        .join(join_lookup(components, component_stats, ["component"]), "sku_id", "left")
        .select(
            "sku_id",
            coalesce("lowest", "sku_id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def compute_product_pagerank(
    ingestions: DataFrame,
    min_baskets: int = 2,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank over SKU pairs that share at least ``min_baskets`` baskets, weighting edges by that count."""
    edges = frequent_pairs(basket_members(ingestions), min_baskets).toDF(
        "source", "target", "weight"
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "sku_id")


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the shop's products into co-purchase clusters."""
    return cluster_products(Shop(spark, data_dir).ingestions)


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each product in the shop's co-purchase graph."""
    return compute_product_pagerank(Shop(spark, data_dir).ingestions)
