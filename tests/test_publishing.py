"""Tests that every sink type is replaced atomically under failures and concurrent writes."""

import subprocess
import sys
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from math import inf, isnan
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallygrid import PublishedTable
from tallygrid.errors import ConcurrentUpdateError, SchemaError, TableBusyError
from tallygrid.schemas import BIGINT
from tallygrid.sinks.catalog import CatalogTable
from tallygrid.sinks.published import Snapshot
from tallygrid.storage import FileSystem
from tests.rows import make_df, jan, collect_tuples

DAILY_SCHEMA = "day DATE, units BIGINT"


RESTART_SCRIPT = """
import contextlib, sys
from tallygrid import create_session
from tallygrid.sinks.catalog import CatalogTable

for rebuild in ("id", "if(id = 2, raise_error('disk on fire'), -id)", "10 * id", "id"):
    spark = create_session(1, {"spark.sql.warehouse.dir": sys.argv[1] + "/warehouse", "spark.log.level": "OFF"})
    if spark.catalog.tableExists("shop.numbers"):
        print([row.n for row in spark.sql("SELECT n FROM shop.numbers").collect()])
    with contextlib.suppress(Exception):
        CatalogTable(spark, "shop.numbers", sys.argv[1] + "/numbers").replace(spark.range(3).selectExpr(rebuild + " n"))
    spark.stop()
"""


def test_catalog_table_survives_session_restart_and_failed_rebuild(tmp_path):
    # Stop sessions in a subprocess because all other tests share one SparkSession.
    command = [sys.executable, "-c", RESTART_SCRIPT, str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.stdout.splitlines() == [
        "[0, 1, 2]",
        "[0, 1, 2]",
        "[0, 10, 20]",
    ], result.stderr[-2000:]


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 7))
    assert collect_tuples(snapshot_df) == [(0,)]
    assert collect_tuples(PublishedTable(spark, str(tmp_path)).read()) == [(5,), (6,)]


def test_interrupted_write_needs_no_cleanup(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    PublishedTable(spark, str(tmp_path)).replace(spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystem, "rename", raise_interrupt)
        PublishedTable(spark, str(tmp_path)).replace(spark.range(100))

    reopened_table = PublishedTable(spark, str(tmp_path))
    assert collect_tuples(reopened_table.read()) == [(0,)]
    assert reopened_table.replace(spark.range(2)) == 2
    assert collect_tuples(reopened_table.read()) == [(0,), (1,)]
    assert [
        len(reopened_table.obsolete_builds(retained_versions))
        for retained_versions in (1, 2)
    ] == [2, 1]


def test_concurrent_writers_each_commit_complete_version(spark, tmp_path):
    def publish(writer_id: int) -> float:
        table = PublishedTable(spark, str(tmp_path))
        table.replace(spark.range(20).select(lit(writer_id).alias("writer")))
        return table.waited_seconds

    with ThreadPoolExecutor(6) as pool:
        assert max(pool.map(publish, range(6))) < 5
    table = PublishedTable(spark, str(tmp_path))
    versions = sorted(
        collect_tuples(table.read(table.snapshot(version))) for version in range(1, 7)
    )
    assert versions == [[(writer_id,)] * 20 for writer_id in range(6)]


def test_writer_times_out_after_repeated_commit_conflicts(spark, tmp_path, monkeypatch):
    PublishedTable(spark, str(tmp_path)).replace(spark.range(1))
    blocked_table = PublishedTable(spark, str(tmp_path), wait_seconds=0.5)
    attempt_times = []

    def get_stale_snapshot() -> Snapshot:
        attempt_times.append(time.monotonic())
        return Snapshot()

    monkeypatch.setattr(blocked_table, "snapshot", get_stale_snapshot)
    with pytest.raises(TableBusyError):
        blocked_table.replace(spark.range(9))
    assert len(attempt_times) > 1 and attempt_times[-1] - attempt_times[0] < 1
    assert collect_tuples(PublishedTable(spark, str(tmp_path)).read()) == [(0,)]


def test_update_rejects_stale_snapshot(spark, tmp_path, monkeypatch):
    table = PublishedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    stale_snapshot = table.snapshot()
    table.replace(spark.range(2))
    with pytest.raises(ConcurrentUpdateError):
        table.update(stale_snapshot, spark.range(3), replacing=None)
    # The update must also fail if another writer commits between the existence check and the rename.
    with monkeypatch.context() as patch, pytest.raises(ConcurrentUpdateError):
        patch.setattr(FileSystem, "exists", lambda *_: False)
        table.update(stale_snapshot, spark.range(3), replacing=None)
    assert collect_tuples(table.read()) == [(0,), (1,)]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    def sum_units_by_day(df):
        return df.groupBy("day").agg(F.sum("units").alias("units"))

    table = PublishedTable(spark, str(tmp_path), partition_by="day")
    table.merge(
        make_df(spark, [(None, 1), (jan(1), 1), (jan(2), 1)], DAILY_SCHEMA),
        sum_units_by_day,
        batch=0,
    )
    unaffected_files = table.read(partitions=[jan(2)]).inputFiles()
    batch_df = make_df(spark, [(None, 5), (jan(1), 5), (jan(3), 5)], DAILY_SCHEMA)
    assert [table.merge(batch_df, sum_units_by_day, batch=1) for _ in range(2)] == [
        3,
        0,
    ]
    assert collect_tuples(table.read()) == [
        (None, 6),
        (jan(1), 6),
        (jan(2), 1),
        (jan(3), 5),
    ]
    assert table.read(partitions=[jan(2)]).inputFiles() == unaffected_files
    with pytest.raises(SchemaError):
        table.append(batch_df.withColumn("units", lit("many")))
