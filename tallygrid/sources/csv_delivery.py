"""Read and validate a delivery of CSV files, resolving columns by name.

Spark's reader applies a schema by position and uses one header for all files, so reordered columns
would be silently swapped. This reader maps columns using each file's own header. Files are parsed
once into a staging table that is shared by validation and loading.

A file is valid (``sound``) if it is readable UTF-8, has every required column and contains no
invalid numeric values.
"""

import csv
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    lit,
    min_by,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import NumericType, StructField, StructType

from tallygrid.errors import SourceError
from tallygrid.functions.numeric import zero_if_null
from tallygrid.functions.parsing import parse_as
from tallygrid.operators.skew import broadcast_if_small
from tallygrid.schemas import INGEST_SEQ_COL, PRODUCT_FIELDS, SALE_FIELDS, STRING
from tallygrid.scratch import COMPACT_PARQUET_OPTIONS, materialize
from tallygrid.session import is_local, add_package_to_worker_path
from tallygrid.sources.csv_files import list_files, split_files
from tallygrid.sources.csv_scan import MAX_LINE_CHARS, read_records
from tallygrid.sources.tables import reading

log = logging.getLogger(__name__)

_RECORDS_PER_BATCH = 4096
_NOT_FOUND_MESSAGE = "it was not found"
# Fields of the summary row that a task emits after each split's records.
_SUMMARY_FIELDS = {
    "file": pa.string(),
    "data_rows": pa.int64(),
    "missing_columns": pa.string(),
    "extra_columns": pa.int32(),
    "read_fault": pa.string(),
}


@dataclass(frozen=True)
class CsvLayout:
    """The layout of a CSV source: its name, the schema of its required columns and its free-text column."""

    source: str
    fields: StructType
    text_field: str


PRODUCT_FILES = CsvLayout("product", PRODUCT_FIELDS, "sku_description")
SALES_FILES = CsvLayout("sales", SALE_FIELDS, "order_id")


def is_invalid(field: StructField) -> Column:
    return parse_as(col(field.name), field.dataType).isNull()


def complaint(field: StructField) -> Column:
    """Return the validation error message for a field, or null if its value is valid."""
    template = f"{field.name} '%s' is not a valid {field.dataType.simpleString()}"
    return when(is_invalid(field), format_string(template, field.name))


def _is_number(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


@dataclass(frozen=True)
class CsvDelivery:
    """Parsed records and validation results returned by :func:`read_delivery`.

    ``files`` has one row per file: ``file``, ``file_id``, ``missing_columns``, ``extra_columns``,
    ``header_ok``, ``data_rows``, ``sound``, ``status`` (``missing``, ``unreadable``, ``bad_header``,
    ``bad_number`` or ``sound``), ``file_fault`` (a file-level error that invalidates all its records)
    and ``refusal`` (the first rejection reason of any kind). ``file_id`` is the numeric file name, if any.

    ``records`` has one row per data record: file metadata columns, ``row_no`` within the file,
    ``ingest_seq`` within the delivery, each required field as a string, ``number_fault``, and
    ``unbound_fields``, which preserves all raw fields when the file is missing a required column.
    Files that cannot be read completely contribute no records.
    """

    layout: CsvLayout
    files: DataFrame
    records: DataFrame

    def typed(
        self, records_df: DataFrame, keep_as_text: Sequence[str] = ()
    ) -> DataFrame:
        """Cast records to their declared types, keeping the lineage columns. Invalid values become null."""
        typed_cols = (
            parse_as(
                col(field.name),
                STRING if field.name in keep_as_text else field.dataType,
            ).alias(field.name)
            for field in self.layout.fields
        )
        return records_df.select(
            "file", "file_id", "row_no", INGEST_SEQ_COL, *typed_cols
        )

    def sound_rows(self, keep_as_text: Sequence[str] = ()) -> DataFrame:
        """Return the typed records from files that passed validation."""
        return self.typed(self.records.where("sound"), keep_as_text)

    def rejected(self, reason: Column) -> DataFrame:
        """Return the raw records with a non-null ``reason``, so they can be quarantined for repair."""
        output_cols = [
            "file",
            "file_id",
            "row_no",
            *self.layout.fields.names,
            "unbound_fields",
        ]
        return self.records.select(*output_cols, reason.alias("reason")).where(
            col("reason").isNotNull()
        )

    def violations(self) -> DataFrame:
        """Return one row per invalid field in files that have all required columns.

        An invalid number is an ``error`` and fails the whole file. An invalid date or timestamp
        is a ``warning``: the file loads, but the sale is dropped or may be ordered incorrectly.
        """
        checks = [
            when(
                is_invalid(field),
                struct(
                    lit(field.name).alias("field"),
                    col(field.name).alias("value"),
                    lit("error" if _is_number(field) else "warning").alias("severity"),
                ),
            )
            for field in self.layout.fields
            if field.dataType != STRING
        ]
        return (
            self.records.where("header_ok")
            .select(
                "file", "file_id", "row_no", explode(array(*checks)).alias("violation")
            )
            .where(col("violation").isNotNull())
            .select("file", "file_id", "row_no", "violation.*")
        )

    def refusals(self) -> DataFrame:
        """Return each invalid ``file`` with its first rejection ``reason``."""
        return self.files.where(~col("sound")).select(
            "file", col("refusal").alias("reason")
        )

    def require_sound(self) -> None:
        """Raise ``SourceError`` if any file is invalid, reporting the first one and its rejection reason."""
        first_invalid = self.files.where(~col("sound")).orderBy("split").first()
        if first_invalid:
            raise SourceError(
                f"Unsound {self.layout.source} file {first_invalid.file}: {first_invalid.refusal}"
            )

    def log_refusals(self) -> None:
        for rejection in self.refusals().toLocalIterator():
            log.warning(
                "Refused %s file %s: %s",
                self.layout.source,
                rejection.file,
                rejection.reason,
            )


def read_delivery(
    spark: SparkSession,
    paths: str | Sequence[str],
    layout: CsvLayout,
    split_bytes: int | None = None,
    refuse_unreadable: bool = False,
) -> CsvDelivery:
    """Parse and validate exactly the files at or under ``paths``, in splits of about ``split_bytes``.

    A missing or unreadable path raises an error that includes the path. With ``refuse_unreadable``,
    it is reported as an invalid file instead.
    """
    reader = _SplitReader(
        layout.fields.names,
        refuse_unreadable=refuse_unreadable,
        single_attempt=is_local(spark),
    )
    raw_df, num_splits = reader.over(spark, paths, split_bytes)
    is_record = col("position").isNotNull()
    numeric_error = when(
        is_record, coalesce(*map(complaint, filter(_is_number, layout.fields)))
    )
    validated_df = raw_df.withColumn("number_fault", numeric_error)
    with reading(f"{layout.source} delivery"):
        staged_df = materialize(
            validated_df, f"{layout.source}-records", **COMPACT_PARQUET_OPTIONS
        )

    by_split = staged_df.where(~is_record | col("number_fault").isNotNull()).groupBy(
        "split"
    )
    first_error = F.min(when(is_record, struct("position", "number_fault"))).alias(
        "first_fault"
    )
    # Global row offsets need a single partition anyway; repartitioning first saves a shuffle for each other window.
    summary_df = by_split.agg(
        *(F.max(name).alias(name) for name in _SUMMARY_FIELDS), first_error
    ).repartition(1)
    splits_df = materialize(
        _with_row_offsets(_with_file_level_summary(summary_df)),
        f"{layout.source}-splits",
    )

    file_metadata_cols = ["file", "file_id", "header_ok", "sound", "file_fault"]
    readable_splits_df = broadcast_if_small(splits_df.where("readable"), num_splits)
    records_df = (
        staged_df.drop(*_SUMMARY_FIELDS)
        .where(is_record)
        .join(readable_splits_df, "split")
    )
    records_df = records_df.select(
        *file_metadata_cols,
        (col("rows_before_in_file") + col("position")).alias("row_no"),
        (col("rows_before") + col("position")).alias(INGEST_SEQ_COL),
        *layout.fields.names,
        "number_fault",
        "unbound_fields",
    )
    return CsvDelivery(
        layout,
        _aggregate_by_file(splits_df, "sound", "status", "refusal", "split"),
        records_df,
    )


def inspect_files(
    spark: SparkSession, paths: str | Sequence[str], layout: CsvLayout
) -> DataFrame:
    """Return header checks and record counts for each file, without validating or storing field values."""
    summary_df, _ = _SplitReader(layout.fields.names, keep_records=False).over(
        spark, paths
    )
    with reading(f"{layout.source} delivery"):
        return materialize(
            _aggregate_by_file(_with_file_level_summary(summary_df)),
            f"{layout.source}-headers",
        )


@dataclass(frozen=True)
class _SplitReader:
    """Parses each split into data records, with required fields as strings, followed by one summary row."""

    required: list[str]
    keep_records: bool = True
    refuse_unreadable: bool = False
    # If False, a failed read is retried once before the file is marked unreadable.
    single_attempt: bool = False

    def over(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        split_bytes: int | None = None,
    ) -> tuple[DataFrame, int]:
        files = list_files(spark, paths)
        if not self.refuse_unreadable and (
            missing_uris := [file.uri for file in files if file.size is None]
        ):
            raise FileNotFoundError(f"Source {', '.join(missing_uris)} was not found")
        add_package_to_worker_path(spark)
        splits_df, num_splits = split_files(spark, files, split_bytes)
        return (
            splits_df.mapInArrow(self._read_splits, from_arrow_schema(self._schema)),
            num_splits,
        )

    @property
    def _schema(self) -> pa.Schema:
        fields = dict.fromkeys(self.required, pa.string()) | {
            "unbound_fields": pa.list_(pa.string())
        }
        return pa.schema(
            {"split": pa.int64(), "position": pa.int64(), **fields, **_SUMMARY_FIELDS}
        )

    def _read_splits(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            try:
                summary = yield from self._read_split(**split)
            except UnicodeDecodeError:
                summary = {"read_fault": "it is not UTF-8 text"}
            except csv.Error as error:
                summary = {"read_fault": f"it has a {error}"}
            except OSError as error:
                is_missing = isinstance(error, FileNotFoundError)
                is_last_attempt = (
                    is_missing
                    or self.single_attempt
                    or TaskContext.get().attemptNumber()
                )
                if not (self.refuse_unreadable and is_last_attempt):
                    raise SourceError(f"{split['file']}: {error}") from error
                summary = {
                    "read_fault": (
                        _NOT_FOUND_MESSAGE
                        if is_missing
                        else f"it could not be read: {error}"
                    )
                }
            yield pa.RecordBatch.from_pylist([split | summary], self._schema)

    def _read_split(
        self, split: int, file: str, start: int, end: int | None
    ) -> Iterator[pa.RecordBatch]:
        header = next(read_records(file), None) or [""]
        # For duplicate column names, use the last occurrence.
        indices = {
            name: index for index, name in enumerate(header) if name in self.required
        }
        missing_cols = [name for name in self.required if name not in indices]
        data_records = filter(
            None, islice(read_records(file, start, end), not start, None)
        )
        row_count = 0
        while records := list(islice(data_records, _RECORDS_PER_BATCH)):
            if self.keep_records:
                fields = pa.array(records, pa.list_(pa.string()))
                columns = {
                    name: _extract_column(fields, indices.get(name, MAX_LINE_CHARS))
                    for name in self.required
                }
                columns |= {
                    "split": np.full(len(records), split),
                    "position": row_count + 1 + np.arange(len(records)),
                }
                columns |= {"unbound_fields": fields} if missing_cols else {}
                null_columns = dict.fromkeys(self._schema.names, pa.nulls(len(records)))
                yield pa.RecordBatch.from_pydict(null_columns | columns, self._schema)
            row_count += len(records)
        num_extra_cols = sum(name not in self.required for name in header)
        return {
            "data_rows": row_count,
            "missing_columns": ", ".join(missing_cols),
            "extra_columns": num_extra_cols,
        }


def _extract_column(records: pa.ListArray, index: int) -> pa.Array:
    """Return the field at ``index`` from each record, or an empty string if the record is too short."""
    offsets = records.offsets.to_numpy()
    return records.values.take(
        pa.array(offsets[:-1] + index, mask=np.diff(offsets) <= index)
    ).fill_null("")


def _with_file_level_summary(summary_df: DataFrame) -> DataFrame:
    """Add the file ID and the file-level read and header status to each split summary."""
    read_error = F.min("read_fault").over(Window.partitionBy("file"))
    flagged_df = summary_df.withColumn("read_fault", read_error).withColumn(
        "readable", col("read_fault").isNull()
    )
    missing_cols = when(col("readable"), col("missing_columns"))
    header_error = when(
        missing_cols != "",
        concat(lit("it lacks the required column(s) "), missing_cols),
    )
    return flagged_df.withColumns(
        {
            "file_id": regexp_extract("file", r"/(-?[0-9]+)(?:\.[^/]*)?\z", 1).try_cast(
                "bigint"
            ),
            "missing_columns": missing_cols,
            "extra_columns": when(col("readable"), col("extra_columns")),
            "data_rows": when(col("readable"), col("data_rows")).otherwise(0),
            "header_ok": missing_cols.eqNullSafe(""),
            "file_fault": coalesce("read_fault", header_error),
        }
    )


def _with_row_offsets(splits_df: DataFrame) -> DataFrame:
    """Add each split's row offsets and its file's validation status and rejection reason.

    The window functions only process one row per split.
    """

    def count_preceding_rows(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("split")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zero_if_null(F.sum("data_rows").over(window))

    row_no = col("rows_before_in_file") + col("first_fault.position")
    first_numeric_error = min_by(
        format_string("row %d: %s", row_no, "first_fault.number_fault"), row_no
    )
    status = (
        when(col("read_fault") == _NOT_FOUND_MESSAGE, "missing")
        .when(~col("readable"), "unreadable")
        .when(~col("header_ok"), "bad_header")
        .when(~col("sound"), "bad_number")
        .otherwise("sound")
    )
    return (
        splits_df.withColumns(
            {
                "rows_before": count_preceding_rows(),
                "rows_before_in_file": count_preceding_rows("file"),
            }
        )
        .withColumn(
            "refusal",
            coalesce(
                "file_fault", first_numeric_error.over(Window.partitionBy("file"))
            ),
        )
        .withColumn("sound", col("refusal").isNull())
        .withColumn("status", status)
    )


def _aggregate_by_file(splits_df: DataFrame, *additional_cols: str) -> DataFrame:
    file_level_cols = [
        "file_id",
        "missing_columns",
        "extra_columns",
        "header_ok",
        "file_fault",
        *additional_cols,
    ]
    return splits_df.groupBy("file").agg(
        F.sum("data_rows").alias("data_rows"),
        *(F.min(name).alias(name) for name in file_level_cols),
    )
