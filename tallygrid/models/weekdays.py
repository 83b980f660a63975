"""Cluster products by their weekday sales profile."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, sqrt, when

from tallygrid.functions.numeric import total
from tallygrid.period import Period
from tallygrid.plans.sales import current_sales, filter_by_order_date
from tallygrid.scratch import checkpoint
from tallygrid.sources.shop import Shop

DEFAULT_PROFILE_PERIOD = Period(date(2024, 12, 25), date(2025, 2, 4))
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def build_weekday_profiles(
    ingestions: DataFrame, period: Period, min_units: int
) -> DataFrame:
    """Compute total ``units`` and each weekday's share for SKUs that sold at least ``min_units``, excluding returns."""
    sales = current_sales(
        filter_by_order_date(ingestions, period).where(col("sku_id").isNotNull())
    )
    shares = (
        (
            total(when(F.weekday("orderdate_utc") == index, col("sales")))
            / F.sum("sales")
        ).alias(weekday)
        for index, weekday in enumerate(WEEKDAYS)
    )
    profiles = (
        sales.where(col("sales") > 0)
        .groupBy("sku_id")
        .agg(F.sum("sales").alias("units"), *shares)
    )
    return profiles.where(col("units") >= min_units)


def cluster_by_weekday(
    ingestions: DataFrame,
    period: Period,
    n_clusters: int = 4,
    min_units: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return each SKU's k-means ``cluster_id`` and the ``distance`` from its profile to the cluster centroid."""
    assembler = VectorAssembler(inputCols=list(WEEKDAYS), outputCol="features")
    profiles = checkpoint(
        assembler.transform(build_weekday_profiles(ingestions, period, min_units))
    )
    # Spark's k-means fails if there are fewer distinct points than clusters.
    n_clusters = profiles.select(*WEEKDAYS).distinct().limit(n_clusters).count()
    if n_clusters < 2:
        assignments = profiles.withColumn("cluster_id", lit(0))
    else:
        assignments = (
            KMeans(k=n_clusters, seed=seed, tol=1e-3, predictionCol="cluster_id")
            .fit(profiles)
            .transform(profiles)
        )

    # The model's centroids lag one iteration behind its assignments, so recompute them.
    centroids = assignments.groupBy("cluster_id").agg(
        *(avg(weekday).alias(f"mean_{weekday}") for weekday in WEEKDAYS)
    )
    distance = sqrt(
        sum((col(weekday) - col(f"mean_{weekday}")) ** 2 for weekday in WEEKDAYS)
    )
    broadcast_centroids = broadcast(centroids)
    return assignments.join(broadcast_centroids, "cluster_id").select(
        "sku_id", "units", "cluster_id", distance.alias("distance")
    )


def weekday_demand_clusters(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PROFILE_PERIOD
) -> DataFrame:
    """Group the shop's products into four clusters by weekday sales profile, to help schedule campaigns."""
    return cluster_by_weekday(Shop(spark, data_dir).ingestions, period)
