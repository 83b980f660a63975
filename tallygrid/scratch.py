"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallygrid.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Writer options for a full copy of a source. Spark sizes scan partitions by bytes on disk plus a fixed open
# cost per file, so capping rows per file keeps the higher compression from adding rows to each task's sort.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": "250000"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    A local session without one gets a temporary directory that is removed at process exit. On a
    cluster that directory would not be visible to all nodes, so the setting is required there.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallygrid-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, for iterative algorithms and reused results."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table with the given writer ``options`` and read it back.

    Unlike a checkpoint, a table supports column pruning and has size statistics, so Spark
    broadcasts it in joins exactly when it is small enough.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
