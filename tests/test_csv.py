"""Test CSV ingestion and export. The random and corrupt records are synthetic."""

import csv
import gzip
import io
import random
from pathlib import Path

import numpy as np
import pyarrow.csv as pa_csv
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygrid.errors import SourceError
from tallygrid.schemas import INGESTIONS_SCHEMA, SALE_FIELDS
from tallygrid.sinks import exports
from tallygrid.sinks.exports import export_source_csv
from tallygrid.sources import csv_delivery, csv_scan
from tallygrid.sources.csv_archive import ARCHIVE_SCHEMA, restore_files
from tallygrid.sources.csv_delivery import SALES_FILES, read_delivery, inspect_files
from tests import awkward
from tests.rows import make_archive_rows, make_df, collect_tuples

HEADER = ",".join(SALE_FIELDS.names)


def write_random_file(path: Path, line_end: str) -> list[list[str]]:
    """Write random records with quotes, commas and line breaks using ``csv.writer``, and return them."""
    rng = random.Random(path.name)
    fragments = ["a", " ", '"', ",", "\n", "\r\n", "\\", "#", "\t", "\0", "注"]
    records = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in SALE_FIELDS]
        for _ in range(200)
    ]
    records[50][1] = "a field that is longer than a block\n" * 100
    records[120:120] = [
        [str(sku_id), "no quoting needed for a whole block", "1", "", ""]
        for sku_id in range(100)
    ]
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [SALE_FIELDS.names, *records[:99], [], *records[99:]]
        )
    return records


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [None, 100], ids=["whole", "split"])
def test_read_delivery_preserves_record_values_and_order(
    spark, tmp_path, line_end, split_bytes
):
    files = {
        file_id: write_random_file(tmp_path / f"{file_id}.csv", line_end)
        for file_id in (9, 10)
    }
    delivery = read_delivery(spark, str(tmp_path), SALES_FILES, split_bytes)
    expected_records = [
        (file_id, row_no, *record)
        for file_id in files
        for row_no, record in enumerate(files[file_id], 1)
    ]
    assert collect_tuples(
        delivery.records.select("ingest_seq", "file_id", "row_no", *SALE_FIELDS.names)
    ) == [
        (ingest_seq, *record) for ingest_seq, record in enumerate(expected_records, 1)
    ]


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.sampled_from(['"', '"', ",", "\n", "\r", "\r\n", "a", "注"]), max_size=60
    ),
    st.integers(1, 9),
)
def test_read_records_matches_csv_module_for_any_split_size(
    tmp_path_factory, characters, split_bytes
):
    text = "".join(characters)
    path = tmp_path_factory.getbasetemp() / "any.csv"
    path.write_bytes(text.encode())
    expected = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ]
    original_limit = csv.field_size_limit()
    with pytest.MonkeyPatch.context() as patch:
        # Use tiny limits so the backward scan rarely reaches the start of the file.
        patch.setattr(csv_scan, "_PROBE_BYTES", 1)
        patch.setattr(csv_scan, "_STRETCH_CHARS", 3)
        patch.setattr(
            csv_scan,
            "MAX_FIELD_CHARS",
            max((len(field) for row in expected for field in row), default=1),
        )
        splits = (
            csv_scan.read_records(f"file:{path}", offset, offset + split_bytes)
            for offset in range(0, len(text.encode()), split_bytes)
        )
        try:
            assert [
                record for records in splits for record in records if record
            ] == expected
        finally:
            csv.field_size_limit(original_limit)


@pytest.mark.parametrize("split_bytes", [None, 10], ids=["whole", "split"])
def test_parsing_is_consistent_across_split_sizes_and_mixed_files(
    spark, tmp_path, split_bytes
):
    file_contents = {
        1: f'{HEADER}\n1,12" wide,1,,\n2,b,1,,\n3,3" wide,1,,\n',
        2: "sku_id,order_id,sales,insert_timestamp_utc,orderdate_utc\n1,a,1,,2025-01-01\r\n2,b,1,,2025-01-02\r3,c,1",
        3: f'{HEADER}\r\n1,"x\r\ny",1,,\r\n2,"half"quoted,1,,"never closed\r\n3,c,1,,\r\n',
        4: f'"a\nnote",{HEADER}\n"\n",1,"x\ny",1,,\n',
    }
    for file_id, text in file_contents.items():
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
    records_df = read_delivery(spark, str(tmp_path), SALES_FILES, split_bytes).records
    assert collect_tuples(
        records_df.select("file_id", "row_no", "sound", *SALE_FIELDS.names)
    ) == [
        (file_id, row_no, True, *(record[name] for name in SALE_FIELDS.names))
        for file_id, text in file_contents.items()
        for row_no, record in enumerate(
            csv.DictReader(io.StringIO(text, newline=""), restval=""), 1
        )
    ]


@pytest.mark.parametrize("split_bytes", [None, 300_000], ids=["whole", "split"])
def test_late_parse_error_rejects_entire_file(spark, tmp_path, split_bytes):
    valid_lines = f"1,{'a' * 1000},1,,\n".encode() * 1200
    (tmp_path / "1.csv").write_bytes(f"{HEADER}\n".encode() + valid_lines + b"\xff")
    (tmp_path / "2.csv").write_bytes(
        f"{HEADER}\n".encode() + valid_lines + b'"' + valid_lines
    )
    delivery = read_delivery(spark, str(tmp_path), SALES_FILES, split_bytes)
    assert delivery.records.isEmpty()
    assert collect_tuples(delivery.files.select("file_id", "data_rows", "refusal")) == [
        (1, 0, "it is not UTF-8 text"),
        (2, 0, f"it has a field larger than field limit ({csv_scan.MAX_FIELD_CHARS})"),
    ]


def test_reads_only_listed_files_in_given_order(spark, tmp_path):
    names = [
        "sales[1].csv",
        "_late.csv",
        ".hidden",
        "50% {off}*.csv",
        "packed.csv.gz",
        "sales1.csv",
    ]
    for units, name in enumerate(names):
        content = f"{HEADER}\n1,a,{units},,\n".encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    delivery = read_delivery(
        spark, [f"{tmp_path}/{name}" for name in [*names[:-1], names[0]]], SALES_FILES
    )
    assert collect_tuples(delivery.sound_rows().select("ingest_seq", "sales")) == [
        (units + 1, units) for units in range(5)
    ]


def test_inspect_files_does_not_materialize_records(spark, tmp_path, monkeypatch):
    materialized_dfs = []
    materialize = csv_delivery.materialize
    monkeypatch.setattr(
        csv_delivery,
        "materialize",
        lambda *args: materialized_dfs.append(materialize(*args))
        or materialized_dfs[-1],
    )
    (tmp_path / "7.csv").write_text("sku_id,note,sales\n1,a,x\n\n2,b,y\n3,c,z\n")
    files_df = inspect_files(spark, str(tmp_path), SALES_FILES).select(
        "file_id", "missing_columns", "data_rows"
    )
    assert collect_tuples(files_df) == [
        (7, "order_id, orderdate_utc, insert_timestamp_utc", 3)
    ]
    assert [df.count() for df in materialized_dfs] == [1]


def test_rejected_files_are_reported_with_reasons(spark, tmp_path):
    (tmp_path / "a good [file].csv").write_text(f"{HEADER}\n1,a,1,someday,\n")
    (tmp_path / "b.csv").write_text(
        f"{HEADER}\n1,a,1,,\n\n1,a,n/a,1999-01-01,\nx,a,1,,\n"
    )
    (tmp_path / "c.csv").write_text("order_id,Sales,orderdate_utc\n")
    (tmp_path / "d.csv").write_bytes(f"{HEADER}\n1,caf\xe9,1,,\n".encode("latin-1"))
    (tmp_path / "e.csv").touch()
    (tmp_path / "f.csv").write_text(
        f"\N{BYTE ORDER MARK}{HEADER}\n1,a,1,,\n", encoding="utf-8"
    )
    delivery = read_delivery(spark, str(tmp_path), SALES_FILES)
    assert [
        (Path(file).name, reason)
        for file, reason in collect_tuples(delivery.refusals())
    ] == [
        ("b.csv", "row 2: sales 'n/a' is not a valid bigint"),
        (
            "c.csv",
            "it lacks the required column(s) sku_id, sales, insert_timestamp_utc",
        ),
        ("d.csv", "it is not UTF-8 text"),
        ("e.csv", f"it lacks the required column(s) {', '.join(SALE_FIELDS.names)}"),
        ("f.csv", "it lacks the required column(s) sku_id"),
    ]
    assert collect_tuples(delivery.sound_rows().select(*SALE_FIELDS.names)) == [
        (1, "a", 1, None, None)
    ]
    with pytest.raises(SourceError, match=r"b\.csv: row 2: sales 'n/a'"):
        delivery.require_sound()


def test_missing_and_unreadable_file_errors_include_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=r"absent\.csv"):
        read_delivery(spark, str(tmp_path / "absent.csv"), SALES_FILES)
    (tmp_path / "broken.csv.gz").write_text("not compressed")
    with pytest.raises(SourceError, match=r"broken\.csv\.gz"):
        read_delivery(spark, str(tmp_path), SALES_FILES)


def test_archived_files_are_restored_byte_for_byte(spark, tmp_path, many_partitions):
    files = awkward.SALES_FILES | {
        7: [HEADER, *(f"{sku_id},a,1,," for sku_id in range(300))]
    }
    sparse_archive_rows = [
        (file_id, 1000 * record_no, text)
        for file_id, record_no, text in make_archive_rows(files)
    ]
    restore_files(
        make_df(spark, sparse_archive_rows[::-1], ARCHIVE_SCHEMA),
        str(tmp_path / "files"),
    )
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "files").iterdir()
    } == {
        f"{file_id}.csv": "".join(f"{record}\n" for record in records).encode()
        for file_id, records in files.items()
    }


def test_export_round_trip_preserves_ingestion_order(spark, tmp_path, many_partitions):
    source_df = make_df(
        spark,
        awkward.generate_edge_case_tables()["sales_ingestions"],
        INGESTIONS_SCHEMA,
    )
    source_df = source_df.dropna(subset=["sku_id", "order_id", "sales"])
    export_source_csv(source_df, SALES_FILES, str(tmp_path / "files"))
    loaded_df = (
        read_delivery(spark, str(tmp_path / "files"), SALES_FILES)
        .sound_rows()
        .select(*INGESTIONS_SCHEMA.names)
    )
    assert [row[1:] for row in collect_tuples(loaded_df)] == [
        row[1:] for row in collect_tuples(source_df)
    ]


@pytest.mark.parametrize("n_rows", [0, 300])
def test_compressed_export_round_trips_and_limits_records_per_file(
    spark, tmp_path, many_partitions, monkeypatch, n_rows
):
    monkeypatch.setattr(exports, "_RECORDS_PER_COMPRESSED_FILE", 25)
    rows = [
        (seq, seq % 7, f'"a,\n{seq}', 1, None, None) for seq in range(1, n_rows + 1)
    ]
    export_source_csv(
        make_df(spark, rows[::-1], INGESTIONS_SCHEMA),
        SALES_FILES,
        str(tmp_path / "files"),
        compressed=True,
    )
    for path in (tmp_path / "files").glob("part-*"):
        header, *records = csv.reader(
            io.StringIO(gzip.decompress(path.read_bytes()).decode())
        )
        assert header == SALE_FIELDS.names and len(records) <= 25
    delivery = read_delivery(spark, str(tmp_path / "files"), SALES_FILES)
    assert collect_tuples(delivery.files.select("status").distinct()) == [("sound",)]
    assert (
        collect_tuples(delivery.sound_rows().select(*INGESTIONS_SCHEMA.names)) == rows
    )


def test_large_export_sorts_into_more_range_partitions_than_session_default(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": 2})
    n_rows = 6_000_000
    column_exprs = [
        "id AS sku_id",
        "'' AS order_id",
        "1L AS sales",
        "date(NULL) AS orderdate_utc",
    ]
    df = spark.range(n_rows, 0, -1).selectExpr(
        "id AS ingest_seq", *column_exprs, "timestamp(NULL) AS insert_timestamp_utc"
    )
    export_source_csv(df, SALES_FILES, str(tmp_path / "files"))
    sku_ids_per_file = [
        pa_csv.read_csv(path)["sku_id"].to_numpy()
        for path in sorted((tmp_path / "files").glob("part-*"))
    ]
    assert np.array_equal(np.concatenate(sku_ids_per_file), np.arange(1, n_rows + 1))
    assert max(map(len, sku_ids_per_file)) < n_rows / 2


def test_parsed_records_are_materialized_with_zstd_compression(spark, tmp_path):
    (tmp_path / "1.csv").write_text(f"{HEADER}\n1,a,1,,\n")
    records_df = read_delivery(spark, str(tmp_path), SALES_FILES).records
    (parquet_uri,) = (
        uri for uri in records_df.inputFiles() if "/sales-records-" in uri
    )
    assert pq.read_metadata(parquet_uri).row_group(0).column(0).compression == "ZSTD"
