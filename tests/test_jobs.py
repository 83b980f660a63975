"""Tests for publishing jobs: invalid input, reruns and failure recovery. The invalid files are synthetic."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallygrid import Period, PublishedTable, Shop, revenue_report
from tallygrid.audits.reports import (
    LEGACY_REPORT_WEEK,
    audit_output,
    revenue_totals_audit,
)
from tallygrid.cli import main
from tallygrid.definitions import load_sql_definition
from tallygrid.errors import SchemaError
from tallygrid.jobs.backfill import backfill, summarise_backfill
from tallygrid.jobs.export import export_report, build_range_partitioned_report
from tallygrid.jobs.refresh import IncrementalReport
from tallygrid.jobs.repair import repair_report
from tallygrid.jobs.repricing import RepricedReport
from tallygrid.jobs.upserts import init_sales_table, upsert_sales
from tallygrid.period import JANUARY_2025
from tallygrid.schemas import (
    INGESTIONS_SCHEMA,
    PERIOD_REQUESTS_SCHEMA,
    PRODUCTS_SCHEMA,
    REPORT_SCHEMA,
    REVENUE_TABLE_SCHEMA,
    INSERT_TIMESTAMP_COL,
)
from tallygrid.sinks.exports import read_ordered
from tallygrid.sources.csv_delivery import SALES_FILES, read_delivery
from tallygrid.sources.tables import conform_to_schema
from tests.compare import assert_matches_sql, assert_same_rows
from tests.plans import physical_plan
from tests.rows import (
    utc_timestamp,
    make_df,
    with_ingest_seq,
    ingestions,
    jan,
    products,
    collect_tuples,
    write_shop,
)

TWO_DAYS = Period(jan(1), jan(2))
EXPECTED_REPORT_ROWS = [("1", jan(1), 2.5, 4, 10.0), ("1", jan(2), 2.5, 0, 0.0)]
SALES_HEADER = "sku_id,order_id,sales,orderdate_utc,insert_timestamp_utc\n"


@pytest.fixture
def tables(tmp_path) -> tuple[str, str]:
    write_shop(
        tmp_path,
        products=with_ingest_seq([(1, "rake", 2.5, None)]),
        sales_ingestions=with_ingest_seq([(1, "a", 4, jan(1), None)]),
        report_periods=[(1, "2025-01-01", "2025-01-02"), (2, "soon", None)],
    )
    return f"{tmp_path}/products.parquet", f"{tmp_path}/sales_ingestions.parquet"


@pytest.fixture
def files(tmp_path) -> tuple[str, str]:
    (tmp_path / "items.csv").write_text(
        "sku_id,sku_description,price,insert_timestamp_utc\n1,rake,2.5,\n"
    )
    (tmp_path / "orders.csv").write_text(f"{SALES_HEADER}1,a,4,2025-01-01,\n")
    return f"{tmp_path}/items.csv", f"{tmp_path}/orders.csv"


@pytest.fixture
def table(spark, tmp_path) -> PublishedTable:
    return PublishedTable(spark, f"{tmp_path}/revenue")


def run(spark, command: str, **options: object) -> int:
    flags = [
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", *str(value).split())
    ]
    return main([*command.split(), *flags], spark)


def test_cli_build_both_publishes_two_versions(spark, tables, files, table, capsys):
    sources = dict(
        zip(["products", "sales", "product_files", "sales_files"], tables + files)
    )
    assert (
        run(
            spark,
            "build-both",
            **sources,
            target=table.path,
            period="2025-01-01 2025-01-02",
        )
        == 0
    )
    assert capsys.readouterr().out == "2 2\n"
    assert (
        table.snapshot().version == 2
        and table.read().columns == REVENUE_TABLE_SCHEMA.names
    )
    assert (
        collect_tuples(table.read().drop(INSERT_TIMESTAMP_COL)) == EXPECTED_REPORT_ROWS
    )


def test_cli_commands_report_results_and_errors(spark, tables, tmp_path, capsys):
    sources = {"products": tables[0], "sales": tables[1]}
    run(
        spark,
        "backfill",
        **sources,
        requests=tmp_path / "report_periods.parquet",
        target=tmp_path / "periods",
    )
    run(
        spark,
        "refresh",
        **sources,
        batch=0,
        target=tmp_path / "live",
        period="2025-01-01 2025-01-03",
    )
    run(
        spark,
        "query daily_revenue",
        data=tmp_path,
        target=tmp_path / "result",
        period="2025-01-01 2025-01-04",
    )
    assert capsys.readouterr().out.splitlines() == [
        "1 built 2 4 10.0",
        "2 rejected None None None",
        "3",
        "4",
    ]
    assert (
        run(
            spark,
            "build-sql",
            **sources,
            target=tmp_path / "none",
            period="2025-01-01 2025-02-30",
        )
        == 1
    )
    assert "'2025-02-30' is not a real date" in capsys.readouterr().err


def test_conform_to_schema_accepts_string_dates_and_uppercase_columns(spark):
    source_df = make_df(
        spark,
        [
            (1, 7, 2, "2025-01-01", "2025-01-01 10:00:00"),
            (1, 8, 2, "2025-01-01 08:00:00", "later"),
        ],
        "SKU_ID INT, Order_Id INT, sales INT, orderdate_utc STRING, insert_timestamp_utc STRING",
    )
    expected = [
        (0, 1, "7", 2, jan(1), utc_timestamp("2025-01-01 10:00")),
        (0, 1, "8", 2, None, None),
    ]
    assert (
        collect_tuples(conform_to_schema(source_df, INGESTIONS_SCHEMA, "sales"))
        == expected
    )
    ntz_df = source_df.withColumn(
        INSERT_TIMESTAMP_COL, col(INSERT_TIMESTAMP_COL).try_cast("timestamp_ntz")
    )
    assert (
        collect_tuples(conform_to_schema(ntz_df, INGESTIONS_SCHEMA, "sales"))
        == expected
    )


def test_backfill_overwrites_only_valid_requested_periods(spark, tmp_path):
    sources = products(spark, [(1, 2.5)]), ingestions(
        spark, [(1, "a", 4, jan(1), None)]
    )
    table = PublishedTable(spark, str(tmp_path), partition_by="period_id")
    backfill(
        *sources,
        make_df(
            spark,
            [(n, "2025-01-01", "2025-01-02") for n in (1, 2, 3)],
            PERIOD_REQUESTS_SCHEMA,
        ),
        table,
    )

    rerun_requests_df = make_df(
        spark,
        [(1, "2025-01-02", "2025-01-01"), (2, "01.01.2025", "2025-01-02")],
        PERIOD_REQUESTS_SCHEMA,
    )
    assert backfill(*sources, rerun_requests_df, table) == 0
    assert collect_tuples(table.read().select("period_id")) == [(2,), (2,), (3,), (3,)]
    assert collect_tuples(summarise_backfill(rerun_requests_df, table)) == [
        (1, "built", 0, 0, 0.0),
        (2, "rejected", None, None, None),
    ]


def test_refresh_skips_unaffected_partitions_and_resumes_after_partial_commit(
    spark, tmp_path, monkeypatch
):
    products_df = products(spark, [(1, 2.5)])
    correction = (1, "a", 4, jan(1), utc_timestamp("2025-03-01"))
    sales_df = ingestions(
        spark, [(1, "a", 9, jan(1), None), (1, "b", 1, jan(2), None), correction]
    )
    initial_df = sales_df.where(col(INSERT_TIMESTAMP_COL).isNull())
    late_df = sales_df.where(col(INSERT_TIMESTAMP_COL).isNotNull())
    job = IncrementalReport(products_df, TWO_DAYS, str(tmp_path))
    assert job.apply(initial_df, 0) == 2
    unaffected_files = job.report.read(partitions=[jan(2)]).inputFiles()

    monkeypatch.setattr(job.report, "update", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        job.apply(late_df, 1)
    assert_same_rows(
        job.report.read().select(*REPORT_SCHEMA.names),
        revenue_report(products_df, initial_df, TWO_DAYS),
    )

    restarted_job = IncrementalReport(products_df, TWO_DAYS, str(tmp_path))
    with pytest.raises(ValueError, match="Batch 1 must be applied"):
        restarted_job.apply(late_df, 2)
    assert [
        restarted_job.apply(late_df, 1),
        restarted_job.apply(late_df, 1),
        restarted_job.apply(sales_df.limit(0), 2),
    ] == [1, 0, 0]
    assert_same_rows(
        restarted_job.report.read().select(*REPORT_SCHEMA.names),
        revenue_report(products_df, sales_df, TWO_DAYS),
    )
    assert (
        restarted_job.report.read(partitions=[jan(2)]).inputFiles() == unaffected_files
    )


def test_incremental_refresh_matches_full_rebuild_after_compaction(
    spark, awkward_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallygrid.jobs.refresh.BATCHES_PER_COMPACTION", 2)
    shop = Shop(spark, awkward_shop)
    job = IncrementalReport(shop.products, TWO_DAYS, str(tmp_path))
    for batch_id in (1, 2, 3):
        job.apply(
            shop.ingestions.where(col("ingest_seq") % 3 == batch_id - 1), batch_id
        )
    assert len(job.log.snapshot().folders) == 2 * TWO_DAYS.day_count
    assert_same_rows(
        job.report.read().select(REPORT_SCHEMA.names),
        revenue_report(shop.products, shop.ingestions, TWO_DAYS),
    )

    new_products_df = products(spark, [(2, 7.0), (99, 1.0)])
    assert IncrementalReport(new_products_df, TWO_DAYS, str(tmp_path)).rebuild() == 4
    assert_same_rows(
        job.report.read().select(REPORT_SCHEMA.names),
        revenue_report(new_products_df, shop.ingestions, TWO_DAYS),
    )
    assert job.report.snapshot().last_batch == 3


def test_repricing_updates_only_changed_skus_without_sales_input_and_resumes(
    spark, tmp_path, monkeypatch
):
    job = RepricedReport(spark, Period(jan(1), jan(1)), str(tmp_path))
    sales_df = ingestions(spark, [(sku, "a", 4, jan(1), None) for sku in (1, 2, 4)])
    assert job.build(products(spark, [(1, 2.5), (2, 1.0)]), sales_df) == 2
    changes_df = make_df(
        spark,
        [(50, 1, "", 3.0, utc_timestamp("2025-01-09")), (51, 4, "", None, None)],
        PRODUCTS_SCHEMA,
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job.report, "update", lambda *_: 1 / 0)
        job.refresh(changes_df, 1)
    with pytest.raises(ValueError, match="Batch 1 must be completed"):
        job.refresh(changes_df, 2)
    assert [job.refresh(changes_df, batch_id) for batch_id in (1, 1, 2)] == [2, 0, 2]
    assert collect_tuples(
        job.report.read().select("sku_id", "sales", "revenue", "price_batch")
    ) == [
        ("1", 4, 12.0, 1),
        ("2", 4, 4.0, 0),
        ("4", 4, None, 1),
    ]


def test_repair_quarantines_invalid_rows(spark, table, tmp_path):
    def make_report(*rows: tuple):
        return make_df(
            spark,
            [(sku, day, 99.0, sales, 99.0, None) for sku, day, sales in rows],
            REVENUE_TABLE_SCHEMA,
        )

    reports = {
        "first": make_report(
            (" 01.0 ", jan(1), 4), ("1", jan(2), None), ("1", None, 1)
        ),
        "second": make_report(("1", jan(1), 3), ("1e0", jan(2), 1), ("2", jan(2), 1)),
    }
    quarantine = PublishedTable(spark, f"{tmp_path}/quarantine")
    repaired_df = repair_report(
        reports, products(spark, [(1, 2.5)]), TWO_DAYS, table, quarantine
    )
    assert collect_tuples(repaired_df) == [
        (*EXPECTED_REPORT_ROWS[0], "first", True),
        (*EXPECTED_REPORT_ROWS[1], "filled", False),
    ]
    assert (
        table.read().columns == REVENUE_TABLE_SCHEMA.names
        and collect_tuples(table.read().drop(INSERT_TIMESTAMP_COL))
        == EXPECTED_REPORT_ROWS
    )
    assert collect_tuples(quarantine.read().select("origin", "sku_text", "reason")) == [
        ("first", "1", "day outside the period"),
        ("first", "1", "no quantity"),
        ("second", "1e0", "malformed SKU"),
        ("second", "2", "unknown SKU"),
    ]


def test_ingestion_reports_load_status_for_every_manifest_file(
    spark, files, tmp_path, capsys
):
    manifests = {
        "product_files": files[0],
        "sales_files": f"{files[1]} {files[0]} {tmp_path}/absent.csv",
    }
    assert run(spark, "take-in", **manifests, target=tmp_path / "loaded") == 0
    assert [
        line.rpartition("/")[2].split("\t")
        for line in capsys.readouterr().out.splitlines()
    ] == [
        ["items.csv", "loaded", "None", "1", "0", "4"],
        ["absent.csv", "missing", "it was not found", *["None"] * 3],
        [
            "items.csv",
            "bad_header",
            "it lacks the required column(s) order_id, sales, orderdate_utc",
            *["None"] * 3,
        ],
        ["orders.csv", "loaded", "None", "1", "0", "1"],
    ]
    assert PublishedTable(spark, f"{tmp_path}/loaded/sales").read().count() == 1


def test_sales_upsert_is_idempotent(spark, files, tmp_path):
    records = [
        "1,a,5,2025-01-01,2025-01-02T00:00:00Z",
        "1,b,1,2025-01-01,",
        "1,c,1,someday,",
    ]
    Path(files[1]).write_text(SALES_HEADER + "\n".join(records))
    delivery = read_delivery(spark, files[1], SALES_FILES)
    quarantine = PublishedTable(spark, f"{tmp_path}/aside")
    table = PublishedTable(spark, f"{tmp_path}/sales", partition_by="orderdate_utc")
    init_sales_table(
        ingestions(spark, [(1, "a", 4, jan(1), None), (2, "z", 3, jan(9), None)]), table
    )
    expected_rows = [
        (1, "a", jan(1), 5, utc_timestamp("2025-01-02")),
        (1, "b", jan(1), 1, None),
        (2, "z", jan(9), 3, None),
    ]
    for actions in (["updated", "inserted", "kept"], ["kept"] * 3):
        assert upsert_sales(delivery, table, quarantine) == 2
        assert collect_tuples(table.read()) == [
            (*row, action) for row, action in zip(expected_rows, actions)
        ]
    assert collect_tuples(quarantine.read().select("row_no", "reason")) == [
        (3, "orderdate_utc 'someday' is not a valid date")
    ]


def test_export_is_globally_sorted_across_part_files(
    spark, awkward_shop, tmp_path, many_partitions
):
    shop = Shop(spark, awkward_shop)
    export_dir = tmp_path / "export"
    export_report(shop.products, shop.ingestions, JANUARY_2025, str(export_dir))
    parts = [
        pq.read_table(path).to_pylist() for path in sorted(export_dir.glob("part-*"))
    ]
    sort_keys = [
        (row["sku_id"] or "", row["date_id"]) for part in parts for row in part
    ]
    assert len(parts) > 1 and sort_keys == sorted(sort_keys)
    numbered_df = read_ordered(spark, str(export_dir), REPORT_SCHEMA)
    assert_matches_sql(
        numbered_df, load_sql_definition("jobs/ordered_revenue_export"), awkward_shop
    )


def test_export_shuffles_products_before_exploding_dates(spark, small_shop):
    shop = Shop(spark, small_shop)
    plan = physical_plan(
        build_range_partitioned_report(shop.products, shop.ingestions, JANUARY_2025)
    )
    assert plan.count("Generate explode") == 1 and plan.index(
        "Generate explode"
    ) < plan.index("Exchange")
    assert plan.count("rangepartitioning") == 1 and "RoundRobin" not in plan


def test_export_splits_hot_sku_across_range_partitions(spark, many_partitions):
    products_df = products(
        spark, [(10, 1.0), *[(2, 2.5)] * 60, (None, 1.0), (3, 1.0), (3, 2.0)]
    )
    sales_df = ingestions(spark, [(2, "a", 4, jan(2), None)])
    report_df = build_range_partitioned_report(
        products_df, sales_df, TWO_DAYS, hot_key_rows=10
    )
    assert_same_rows(
        report_df.drop("ingest_seq"), revenue_report(products_df, sales_df, TWO_DAYS)
    )
    partitioned_rows = collect_tuples(
        report_df.select("sku_id", "date_id", "ingest_seq", spark_partition_id())
    )
    assert [row[-1] for row in partitioned_rows] == sorted(
        row[-1] for row in partitioned_rows
    )
    assert len({row[-1] for row in partitioned_rows if row[0] == "2"}) > 2


def test_totals_audit_deduplicates_sales_once(spark, small_shop, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = physical_plan(revenue_totals_audit(spark, small_shop))
    assert (
        "sales_ingestions" not in plan
        and len(set(re.findall(r"daily-sales-\w+", plan))) == 1
    )


def test_output_audit_rejects_schema_mismatch(spark):
    valid_df = make_df(spark, [], REVENUE_TABLE_SCHEMA)
    for invalid_df in (
        valid_df.drop(INSERT_TIMESTAMP_COL),
        valid_df.select(*valid_df.columns[::-1]),
        valid_df.withColumn("sales", lit(1)),
    ):
        with pytest.raises(SchemaError):
            audit_output(invalid_df, products(spark, []), LEGACY_REPORT_WEEK)
