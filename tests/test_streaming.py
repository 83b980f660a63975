"""Tests for streaming crash recovery and arbitrarily late data. The invalid records are synthetic."""

import os
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallygrid import Period, PublishedTable, Shop
from tallygrid.definitions import load_sql_definition
from tallygrid.period import JANUARY_2025
from tallygrid.schemas import INGESTIONS_SCHEMA, PRODUCTS_SCHEMA, SALE_FIELDS
from tallygrid.streaming.files import SalesFileLoader
from tallygrid.streaming.monitors import FeedMonitor, OrderBursts, UnknownSkuAlerts
from tallygrid.streaming.runner import read_file_stream
from tallygrid.streaming.sales import ChangeFeed, CurrentSales, LiveReport
from tests.compare import assert_matches_sql
from tests.plans import count_scanned_rows
from tests.rows import (
    make_arrow_table,
    utc_timestamp,
    make_df,
    ingestions,
    jan,
    products,
    collect_tuples,
)

NOON = utc_timestamp("2025-01-01 12:00")
HOUR = timedelta(hours=1)


class LandingFolder:
    """A file stream source directory that receives rows as numbered Parquet files."""

    def __init__(self, spark, folder: Path, schema=INGESTIONS_SCHEMA) -> None:
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.arrived = 0
        self.stream = read_file_stream(spark, str(folder), schema)

    def land(self, *rows: tuple) -> None:
        sequenced_rows = [
            (self.arrived + offset, *row) for offset, row in enumerate(rows, start=1)
        ]
        pq.write_table(
            make_arrow_table(sequenced_rows, self.schema),
            self.folder / f"{self.arrived}.parquet",
        )
        self.arrived += len(rows)


@pytest.fixture
def inbox(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "inbox")


@pytest.fixture
def crash_and_resume(monkeypatch):
    """Fail a job right after it publishes its first table, then restart it so that Spark replays the batch."""

    def run(job, *streams) -> None:
        original_update = PublishedTable.update

        def update_then_fail(*args, **kwargs):
            original_update(*args, **kwargs)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(PublishedTable, "update", update_then_fail)
            job.start(*streams).awaitTermination()
        job.start(*streams).awaitTermination()

    return run


@pytest.fixture
def rows_written(monkeypatch) -> list[int]:
    """Record the row count of each build written by any table during the test."""
    row_counts = []
    original_write = PublishedTable._write

    def write_and_count(table, df):
        write_result = original_write(table, df)
        row_counts.extend(write_result.row_counts.values())
        return write_result

    monkeypatch.setattr(PublishedTable, "_write", write_and_count)
    return row_counts


def apply_in_batches(job, shop_dir: str, n_batches: int) -> None:
    table = pq.read_table(f"{shop_dir}/sales_ingestions.parquet").sort_by("ingest_seq")
    size = -(-len(table) // n_batches)
    for batch_id in range(n_batches):
        job.apply(
            job.prepare(
                job.spark.createDataFrame(
                    table.slice(batch_id * size, size), INGESTIONS_SCHEMA
                )
            ),
            batch_id,
        )


def round_trip_parquet(df, folder: Path):
    df.write.parquet(str(folder))
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


def test_write_amplification_is_bounded_over_twenty_batches(
    spark, tmp_path, small_shop, rows_written
):
    job = CurrentSales(spark, str(tmp_path))
    apply_in_batches(job, small_shop, 20)
    assert_matches_sql(
        job.result(), load_sql_definition("streaming/stream_latest_sales"), small_shop
    )
    assert sum(rows_written) <= 3 * job.result().count()
    assert len(job.table.log.snapshot().row_counts) < 10


def test_late_rows_do_not_trigger_full_day_rewrite(
    spark, tmp_path, rows_written, monkeypatch
):
    monkeypatch.setattr("tallygrid.sinks.log_table.BUILDS_PER_COMPACTION", 2)
    job = LiveReport(
        products(spark, [(sku, 2.0) for sku in range(100)]),
        Period(jan(1), jan(1)),
        str(tmp_path),
    )
    job.apply(ingestions(spark, [(sku, "a", 1, jan(1), NOON) for sku in range(100)]), 0)
    rows_written.clear()
    for batch_id in (1, 2):
        job.apply(
            ingestions(
                spark, [(7, "a", 10 * batch_id, jan(1), NOON + batch_id * HOUR)]
            ),
            batch_id,
        )
    assert rows_written == [1] * 6
    assert collect_tuples(job.result().where("sales != 1")) == [
        ("7", jan(1), 2.0, 20, 40.0)
    ]


@pytest.mark.parametrize(
    ("make_job", "expected"),
    [
        (
            lambda shop, folder: LiveReport(shop.products, JANUARY_2025, folder),
            "plans/daily_revenue",
        ),
        (
            lambda shop, folder: ChangeFeed(shop.spark, folder),
            "streaming/stream_sales_change_feed",
        ),
        (
            lambda shop, folder: OrderBursts(shop.spark, folder),
            "streaming/stream_order_bursts",
        ),
    ],
)
def test_compaction_preserves_results(
    spark, tmp_path, awkward_shop, monkeypatch, make_job, expected
):
    monkeypatch.setattr(
        "tallygrid.sinks.log_table._worth_compacting",
        lambda row_counts: list(row_counts)[-2:],
    )
    job = make_job(Shop(spark, awkward_shop), str(tmp_path))
    apply_in_batches(job, awkward_shop, 3)
    assert_matches_sql(job.result(), load_sql_definition(expected), awkward_shop)


def test_compaction_drops_matched_sales(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallygrid.sinks.log_table.BUILDS_PER_COMPACTION", 2)
    job = UnknownSkuAlerts(spark, str(tmp_path))
    for batch_id, catalog_rows in enumerate([[], [(1, 0, "rake", 2.0, NOON)]]):
        sales_df = ingestions(spark, [(batch_id, "a", 1, jan(1), NOON)])
        job.apply(
            job.prepare(make_df(spark, catalog_rows, PRODUCTS_SCHEMA), sales_df),
            batch_id,
        )
    assert collect_tuples(job.unmatched.log.read()) == [(1, NOON)]


def test_current_sales_ignores_late_arriving_stale_versions(
    spark, tmp_path, inbox, crash_and_resume
):
    job = CurrentSales(spark, f"{tmp_path}/job")
    inbox.land((1, "a", None, jan(1), NOON), (1, "a", 3, None, None))
    job.start(inbox.stream).awaitTermination()
    inbox.land(
        (1, "a", 9, jan(1), NOON - HOUR),
        (1, "a", 9, jan(1), NOON),
        (1, "a", 0, None, NOON),
    )
    crash_and_resume(job, inbox.stream)
    assert collect_tuples(job.result()) == [
        (1, "a", None, 0, NOON, 5),
        (1, "a", jan(1), None, NOON, 1),
    ]


def test_live_report_is_complete_after_each_batch(
    spark, tmp_path, inbox, crash_and_resume
):
    job = LiveReport(
        products(spark, [(1, 2.0)]), Period(jan(1), jan(2)), f"{tmp_path}/job"
    )
    inbox.land((1, "a", 5, jan(1), NOON))
    job.start(inbox.stream).awaitTermination()
    assert collect_tuples(job.result()) == [
        ("1", jan(1), 2.0, 5, 10.0),
        ("1", jan(2), 2.0, 0, 0.0),
    ]
    inbox.land((1, "a", 2, jan(1), NOON + 2000 * HOUR))
    crash_and_resume(job, inbox.stream)
    assert collect_tuples(job.result()) == [
        ("1", jan(1), 2.0, 2, 4.0),
        ("1", jan(2), 2.0, 0, 0.0),
    ]


def test_live_report_scans_each_batch_once(spark, tmp_path):
    job = LiveReport(
        products(spark, [(1, 2.0)]), Period(jan(1), jan(1)), f"{tmp_path}/job"
    )
    job.apply(ingestions(spark, [(1, "a", 5, jan(1), NOON)]), 0)
    updates = [(1, "a", step, jan(1), NOON + step * HOUR) for step in range(1, 101)]
    batch_df = round_trip_parquet(ingestions(spark, updates), tmp_path / "batch")
    assert (
        len(updates)
        <= count_scanned_rows(spark, lambda: job.apply(batch_df, 1))
        < 2 * len(updates)
    )
    assert collect_tuples(job.result()) == [("1", jan(1), 2.0, 100, 200.0)]


# Covers null keys, quantities and timestamps, an empty order ID, a duplicate row, a timestamp tie and an empty batch.
EDGE_CASE_BATCHES = [
    [
        (1, 1, None, 5, jan(1), None),
        (2, 1, "", 3, jan(1), NOON),
        (3, None, None, 4, None, None),
    ],
    [],
    [
        (4, 1, None, 7, jan(1), NOON),
        (4, 1, None, 7, jan(1), NOON),
        (5, 1, "", 9, jan(1), NOON),
        (6, None, None, None, None, NOON),
        (7, 1, "a", None, date.max, None),
    ],
]


def test_live_report_handles_edge_cases_and_replayed_batches(spark, tmp_path):
    job = LiveReport(
        products(spark, [(1, 2.0), (None, 1.0)]), Period(jan(1), jan(1)), str(tmp_path)
    )
    for batch_id in (0, 1, 2, 2, 0):
        job.apply(
            job.prepare(make_df(spark, EDGE_CASE_BATCHES[batch_id], INGESTIONS_SCHEMA)),
            batch_id,
        )
    assert collect_tuples(job.result()) == [
        (None, jan(1), 1.0, 0, 0.0),
        ("1", jan(1), 2.0, 10, 20.0),
    ]


def test_live_report_catches_up_with_sales_compacted_before_crash(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallygrid.sinks.log_table.BUILDS_PER_COMPACTION", 2)
    job = LiveReport(products(spark, [(1, 2.0)]), Period(jan(1), jan(1)), str(tmp_path))
    job.apply(ingestions(spark, [(1, "a", 5, jan(1), NOON)]), 0)
    correction_df = ingestions(spark, [(1, "a", 2, jan(1), NOON + HOUR)])
    job.current.apply(correction_df, 1)
    assert len(job.current.table.log.snapshot().row_counts) == 1
    job.apply(correction_df, 1)
    assert collect_tuples(job.result()) == [("1", jan(1), 2.0, 2, 4.0)]


@pytest.mark.parametrize("hot_key_rows", [10, 1], ids=["ordinary", "hot"])
def test_change_feed_scans_stored_sales_once_per_batch(spark, tmp_path, hot_key_rows):
    job = ChangeFeed(spark, str(tmp_path), hot_key_rows)
    stored_rows = [(sku, "a", 5, jan(1), NOON) for sku in range(100)]
    job.apply(ingestions(spark, stored_rows), 0)
    batch_df = ingestions(
        spark, [(7, "a", 5 + step, jan(1), NOON + step * HOUR) for step in (1, 2)]
    )
    assert (
        len(stored_rows)
        <= count_scanned_rows(spark, lambda: job.apply(batch_df, 1))
        < 2 * len(stored_rows)
    )
    assert collect_tuples(
        job.result().where("change_type = 'update'").select("old_sales", "new_sales")
    ) == [(5, 6), (6, 7)]


@pytest.mark.parametrize("hot_key_rows", [10, 1], ids=["ordinary", "hot"])
def test_change_feed_handles_edge_cases_and_replayed_batches(
    spark, tmp_path, hot_key_rows
):
    job = ChangeFeed(spark, str(tmp_path), hot_key_rows)
    for batch_id in (0, 1, 2, 2, 0):
        job.apply(
            make_df(spark, EDGE_CASE_BATCHES[batch_id], INGESTIONS_SCHEMA), batch_id
        )
    assert collect_tuples(job.result()) == [
        (1, 1, None, jan(1), "insert", None, 5, 5),
        (2, 1, "", jan(1), "insert", None, 3, 3),
        (3, None, None, None, "insert", None, 4, 4),
        (4, 1, None, jan(1), "update", 5, 7, 2),
        (6, None, None, None, "update", 4, None, -4),
        (7, 1, "a", date.max, "insert", None, None, 0),
    ]


def test_change_feed_emits_hot_key_changes_exactly_once(
    spark, tmp_path, inbox, crash_and_resume, many_partitions
):
    job = ChangeFeed(spark, f"{tmp_path}/job", hot_key_rows=10)
    inbox.land((1, "a", 5, jan(1), NOON))
    job.start(inbox.stream).awaitTermination()
    # In each group of three rows, the first changes the quantity, the second repeats it and the third is stale.
    steps = [
        (step, NOON + hours * HOUR)
        for step in range(1, 21)
        for hours in (2 * step, 2 * step + 1, 0)
    ]
    inbox.land(
        *(
            (1, "a", 5 + step if timestamp > NOON else 0, jan(1), timestamp)
            for step, timestamp in steps
        )
    )
    crash_and_resume(job, inbox.stream)
    assert collect_tuples(
        job.result().select("ingest_seq", "change_type", "old_sales", "delta")
    ) == [
        (1, "insert", None, 5),
        *((3 * step - 1, "update", 4 + step, 1) for step in range(1, 21)),
    ]


def test_feed_monitor_windows_include_rows_arriving_months_late(
    spark, tmp_path, inbox, crash_and_resume
):
    job = FeedMonitor(spark, f"{tmp_path}/job")
    inbox.land((1, "a", 1, jan(1), NOON), (1, "a", 1, jan(1), NOON + 2000 * HOUR))
    crash_and_resume(job, inbox.stream)
    inbox.land((1, None, 1, jan(1), NOON), (1, "a", 1, jan(1), None))
    job.start(inbox.stream).awaitTermination()
    assert [row[1:] for row in collect_tuples(job.result())] == [(2, 0, 1)] * 4 + [
        (1, 1, 0)
    ] * 4


def test_late_row_merges_two_bursts_across_midnight(
    spark, tmp_path, inbox, crash_and_resume
):
    job = OrderBursts(spark, f"{tmp_path}/job")
    midnight = utc_timestamp("2025-01-02 00:00")
    inbox.land(
        *(
            (1, "a", 1, jan(1), midnight + half_hours * HOUR / 2)
            for half_hours in (-2, -1, 1, 2)
        )
    )
    job.start(inbox.stream).awaitTermination()
    assert collect_tuples(job.result()) == []
    inbox.land((1, "a", 1, jan(1), midnight))
    crash_and_resume(job, inbox.stream)
    assert collect_tuples(job.result()) == [("a", midnight - HOUR, midnight + HOUR, 5)]


def test_late_catalog_row_retracts_alerts(spark, tmp_path, inbox, crash_and_resume):
    job = UnknownSkuAlerts(spark, f"{tmp_path}/job")
    catalog = LandingFolder(spark, tmp_path / "catalog", PRODUCTS_SCHEMA)
    before_match_window = NOON - timedelta(microseconds=1)
    inbox.land((1, "a", 1, jan(1), NOON), (1, "b", 1, jan(1), before_match_window))
    job.start(catalog.stream, inbox.stream).awaitTermination()
    assert collect_tuples(job.result()) == [(1, jan(1), 2, before_match_window)]
    catalog.land((1, "rake", 2.0, NOON + 24 * HOUR))
    inbox.land((2, "c", 1, jan(1), NOON))
    crash_and_resume(job, catalog.stream, inbox.stream)
    assert collect_tuples(job.result()) == [
        (1, jan(1), 1, before_match_window),
        (2, jan(1), 1, NOON),
    ]


def test_each_file_is_loaded_exactly_once(spark, tmp_path, crash_and_resume):
    folder = tmp_path / "inbox"
    header = ",".join(SALE_FIELDS.names)
    folder.mkdir()
    job = SalesFileLoader(spark, f"{tmp_path}/job", str(folder))
    stream = job.watch()
    (folder / "week [2].csv").write_text(
        f"{header}\n1,a,2,2025-01-01,never\n1,b,two,2025-01-01,\n"
    )
    crash_and_resume(job, stream)
    (folder / "year-old.csv").write_text("sku_id;sales\n1;2\n")
    os.utime(folder / "year-old.csv", (NOON.timestamp(), NOON.timestamp()))
    job.start(stream).awaitTermination()

    assert collect_tuples(job.sales.read().select(*SALE_FIELDS.names)) == [
        (1, "a", 2, jan(1), None)
    ]
    assert [row[2:-1] for row in collect_tuples(job.result())] == [
        (True, 1, 1, 2, None),
        (False, 0, 1, 0, None),
    ]
    (_, reason, unbound), invalid_row = collect_tuples(
        job.quarantine.read().select("row_no", "reason", "unbound_fields")
    )
    assert reason.startswith("it lacks the required column(s) sku_id") and unbound == [
        "1;2"
    ]
    assert invalid_row == (2, "sales 'two' is not a valid bigint", None)


def test_empty_and_unreadable_files_are_recorded_without_failing_stream(
    spark, tmp_path
):
    folder = tmp_path / "inbox"
    folder.mkdir()
    job = SalesFileLoader(spark, f"{tmp_path}/job", str(folder))
    (folder / "1.csv").touch()
    job.start(job.watch()).awaitTermination()
    assert job.result().count() == 1
    (folder / "2.csv.gz").write_text("not compressed")
    (folder / "3.csv").write_text(f"{','.join(SALE_FIELDS.names)}\n1,a,2,2025-01-01,\n")
    job.start(job.watch()).awaitTermination()
    load_audit_df = job.result().selectExpr(
        "file_id", "header_ok", "loaded_rows", "left(file_fault, 20)"
    )
    assert collect_tuples(load_audit_df) == [
        (1, False, 0, "it lacks the require"),
        (2, False, 0, "it could not be read"),
        (3, True, 1, None),
    ]
