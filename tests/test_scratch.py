"""Tests that intermediate results use the configured checkpoint directory, with no local fallback on a cluster."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallygrid.scratch import (
    COMPACT_PARQUET_OPTIONS,
    checkpoint,
    materialize,
    get_checkpoint_dir,
)
from tallygrid.storage import FileSystem


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )
    checkpoint_path = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    entries_before = set(checkpoint_path.iterdir())
    assert checkpoint(spark.range(3)).count() == 3
    assert set(checkpoint_path.iterdir()) > entries_before


def test_materialize_limits_rows_per_scan_task_for_compressible_data(spark, configure):
    configure({"spark.sql.files.minPartitionNum": 1})
    materialized_df = materialize(
        spark.range(12_000_000, numPartitions=1).select(lit(1)),
        "ones",
        **COMPACT_PARQUET_OPTIONS,
    )
    rows_per_task = [
        row["count"]
        for row in materialized_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 12_000_000 and max(rows_per_task) <= 8_000_000


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(mock_session_without_checkpoint_dir(master))


def test_local_session_falls_back_to_temp_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_discard_only_deletes_paths_allocated_by_same_instance(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    owned_path = fs.new_path(f"{tmp_path}/draft-")
    fs.make_folder(owned_path)
    for path, non_owner_fs in (
        (str(tmp_path), fs),
        (owned_path, FileSystem(spark, str(tmp_path))),
    ):
        with pytest.raises(ValueError, match="not made by this run"):
            non_owner_fs.discard(path)
    fs.discard(owned_path)
    assert list(tmp_path.iterdir()) == []
