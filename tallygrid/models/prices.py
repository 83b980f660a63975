"""Estimate missing catalog prices from product descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    exp,
    explode_outer,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
)

from tallygrid.functions.numeric import is_finite, total
from tallygrid.operators.regression import fit_word_weights
from tallygrid.operators.skew import join_lookup
from tallygrid.plans.catalog import get_current_products
from tallygrid.scratch import materialize
from tallygrid.sources.shop import Shop


def estimate_prices(products: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Return ``est_price`` for unpriced products and for a holdout set used to measure the error.

    Each word of a description multiplies the price by a factor, fitted by ridge regression on the log
    price of the remaining priced products. The estimate is null if there is no training data.
    """
    words = regexp_extract_all(
        lower(coalesce("sku_description", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    catalog = get_current_products(products, "sku_description", "price")
    catalog = materialize(
        catalog.select("sku_id", "price", array_distinct(words).alias("words")),
        "described",
    )
    has_valid_price = is_finite("price") & (col("price") > 0)
    held_out = col("sku_id") % holdout_modulus == 0
    training = catalog.where(has_valid_price & ~held_out).select(
        "sku_id", "words", log("price").alias("label")
    )
    to_score = catalog.where(col("price").isNull() | (has_valid_price & held_out))

    min_label, mean_label, max_label = training.agg(
        F.min("label"), avg("label"), F.max("label")
    ).first()
    if mean_label is None:
        return to_score.select(
            "sku_id", "price", lit(None).cast("double").alias("est_price")
        )
    weights = fit_word_weights(
        training.withColumn("label", col("label") - mean_label), key="sku_id"
    )
    weighted_words = join_lookup(
        to_score.withColumn("word", explode_outer("words")), weights, ["word"]
    )
    # Clamp to the training range, which a description with many high-weight words could otherwise exceed.
    log_price = least(
        greatest(mean_label + total("weight"), lit(min_label)), lit(max_label)
    )
    return weighted_words.groupBy("sku_id", "price").agg(
        exp(log_price).alias("est_price")
    )


def missing_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shop's missing prices so that sales of unpriced products can be valued."""
    return estimate_prices(Shop(spark, data_dir).products)
