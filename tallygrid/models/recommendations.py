"""Item-to-item product recommendations based on basket co-occurrence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    inline,
    lit,
    row_number,
    struct,
)

from tallygrid.baskets.contents import count_baskets_per_item, basket_members
from tallygrid.operators.graph import symmetrize_edges
from tallygrid.operators.itemsets import frequent_pairs
from tallygrid.scratch import checkpoint
from tallygrid.sources.shop import Shop

TRAINING_CUTOFF_DATE = date(2025, 2, 1)
# Minimum support for a pair. A single co-occurrence is noise, since a large order pairs up all of its products.
MIN_SHARED_BASKETS = 2
# A basket with this many products besides the pair contributes half weight to the pair's score.
HALF_WEIGHT_BASKET_SIZE = 30


def recommend_related(ingestions: DataFrame, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` related SKUs for every sold SKU, ranked by score.

    Each shared basket adds up to 1 to a pair's score, with larger baskets weighted less. The overall
    best sellers add a score below 1 for every SKU, so they act as a fallback for products with too
    few co-purchases.
    """
    members = basket_members(ingestions)
    # Use integer thousandths so that the score does not depend on summation order.
    weight = floor(
        1000 * HALF_WEIGHT_BASKET_SIZE / (HALF_WEIGHT_BASKET_SIZE + col("n_items") - 2)
    )
    pairs = frequent_pairs(members, MIN_SHARED_BASKETS, score=F.sum(weight) / 1000)
    co_purchases = symmetrize_edges(
        pairs.drop("baskets").toDF("source", "target", "score")
    )

    popularity = checkpoint(count_baskets_per_item(members))
    best_sellers = [
        struct(lit(item).cast("bigint"), lit(n_baskets / (n_baskets + 1)))
        for item, n_baskets in popularity.orderBy(desc("baskets"), "item").take(
            top_k + 1
        )
    ]
    best_sellers_array = array(*best_sellers).cast(
        "array<struct<target:bigint,score:double>>"
    )
    fallbacks = popularity.select(
        col("item").alias("source"), inline(best_sellers_array)
    )

    rank = row_number().over(
        Window.partitionBy("source").orderBy(desc("score"), "target")
    )
    return (
        co_purchases.unionByName(fallbacks)
        .where(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(F.sum("score").alias("score"))
        .select(
            col("source").alias("sku_id"),
            rank.alias("rank_no"),
            col("target").alias("related_sku"),
            "score",
        )
        .where(col("rank_no") <= top_k)
    )


def related_product_recommendations(
    spark: SparkSession, data_dir: str, before: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Return the top five recommendations per product, based on the shop's orders before the cutoff date."""
    return recommend_related(
        Shop(spark, data_dir).ingestions.where(col("orderdate_utc") < before)
    )
