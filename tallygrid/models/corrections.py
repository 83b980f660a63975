"""Predict from a sale's first ingestion whether its quantity will be corrected."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    lit,
    log10,
    min_by,
    signum,
    unix_micros,
    when,
)

from tallygrid.functions.clock import MICROS_PER_SECOND, utc_day
from tallygrid.period import Period
from tallygrid.plans.sales import channel, current_sales, filter_by_order_date
from tallygrid.schemas import INGEST_SEQ_COL, SALE_KEY, INSERT_TIMESTAMP_COL
from tallygrid.scratch import checkpoint, materialize, new_scratch_path
from tallygrid.sources.shop import Shop

DEFAULT_SCORING_PERIOD = Period(date(2025, 1, 22), date(2025, 1, 31))
# Fallback risk when there are no earlier sales to train on.
DEFAULT_RISK = 0.5


def _categorical_features() -> dict[str, Column]:
    """Return the categorical feature columns derived from a sale's first ingestion."""
    quantity = col("first_sales").cast("double")
    # Each small quantity is its own category; large ones are bucketed by order of magnitude.
    power_of_ten = signum(quantity) * 10 ** ceil(log10(F.abs(quantity)))
    quantity_bucket = when(F.abs(quantity) <= 12, quantity).otherwise(power_of_ten)
    days_late = datediff(utc_day("first_stamp"), "orderdate_utc")
    # Source systems differ in timestamp precision, which distinguishes them when the order id does not.
    is_whole_second = unix_micros("first_stamp") % MICROS_PER_SECOND == 0
    features = {
        "channel": channel(),
        "quantity": quantity_bucket,
        "late": days_late > 0,
        "whole_second": is_whole_second,
    }
    return {
        name: coalesce(feature.cast("string"), lit("unknown"))
        for name, feature in features.items()
    }


def score_correction_risk(ingestions: DataFrame, period: Period) -> DataFrame:
    """Return the predicted ``risk`` of each sale in the period and whether it was actually ``corrected``.

    A logistic regression is trained on the sales ordered before the period. All features are
    categorical, so it is fitted on one weighted row per combination, regardless of the number of sales.
    """
    features = _categorical_features()
    sales = current_sales(
        ingestions.where(col("orderdate_utc") <= period.end),
        first_sales=min_by("sales", INGEST_SEQ_COL),
        first_stamp=min_by(INSERT_TIMESTAMP_COL, INGEST_SEQ_COL),
    ).withColumns(
        {"corrected": ~col("sales").eqNullSafe(col("first_sales")), **features}
    )
    sales = materialize(sales.select(*SALE_KEY, "corrected", *features), "sale-traits")

    historical_sales = sales.where(col("orderdate_utc") < period.start)
    combinations = historical_sales.groupBy(
        *features, col("corrected").cast("double").alias("label")
    ).count()
    # Sort for a deterministic summation order, so that reruns produce the same coefficients.
    training = checkpoint(combinations.sortWithinPartitions(*features, "label"))
    if training.isEmpty():
        return filter_by_order_date(sales, period).select(
            *SALE_KEY, "corrected", lit(DEFAULT_RISK).alias("risk")
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**14
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-3, tol=1e-5
    )
    # Save and reload the model to drop its reference to the session, which cannot always be serialised to executors.
    model_path = new_scratch_path(ingestions.sparkSession, "correction-model")
    regression.fit(hasher.transform(training)).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(filter_by_order_date(sales, period))
    )
    return scored.select(
        *SALE_KEY, "corrected", vector_to_array("probability")[1].alias("risk")
    )


def correction_risk_model(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_SCORING_PERIOD
) -> DataFrame:
    """Score how likely each of the shop's sales in the period is to be corrected."""
    return score_correction_risk(Shop(spark, data_dir).ingestions, period)
