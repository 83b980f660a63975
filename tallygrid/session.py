"""Create a Spark session tuned for these jobs.

Results do not depend on these settings, so any existing session also works. Skew join handling
does require adaptive query execution, which Spark enables by default.
"""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from tallygrid.sinks.catalog import restore_views

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Most jobs share their first stages, so a larger codegen cache lets them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on ``local_cores`` threads, or on the master configured through ``spark-submit``.

    Restores the catalog views published by earlier sessions that used the same warehouse directory.
    """
    builder = SparkSession.builder.appName("tallygrid").config(map=SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            map={
                "spark.sql.shuffle.partitions": str(local_cores),
                # Listing local files on the driver is faster than scheduling a job to list them.
                "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            }
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    restore_views(spark)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package's parent directory to the workers' ``PYTHONPATH`` so a checkout runs without installation."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
