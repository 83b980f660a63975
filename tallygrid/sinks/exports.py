"""File exports for downstream systems. Rows are globally sorted when the files are read in name order."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallygrid.functions.numeric import zero_if_null
from tallygrid.operators.running import with_preceding_aggregates
from tallygrid.schemas import INGEST_SEQ_COL
from tallygrid.scratch import materialize
from tallygrid.session import get_shuffle_partitions
from tallygrid.sources.csv_delivery import CsvLayout

# Spark pads part file numbers to five digits; beyond that, the names no longer sort correctly.
_MAX_FILES = 100_000
# Compressed files are not splittable, so a single task has to read each one in full.
_RECORDS_PER_COMPRESSED_FILE = 250_000
# Each range partition is sorted by one task and spills to disk if it exceeds that task's memory.
_RECORDS_PER_RANGE = 2_000_000
_CSV_DIALECT = {
    "escape": '"',
    # If unset, this defaults to NUL, which would then be stripped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def range_partition_for_export(
    df: DataFrame, sort_cols: Sequence[Column | str], min_partitions: int = 1
) -> DataFrame:
    """Range-partition ``df`` in ascending order, with one partition per export file.

    Spark sizes the partitions unless the session has fewer shuffle partitions than ``min_partitions``.
    """
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    num_partitions = min(max(shuffle_partitions, min_partitions), _MAX_FILES)
    if num_partitions != shuffle_partitions:
        return df.repartitionByRange(num_partitions, *sort_cols)
    return df.repartitionByRange(*sort_cols)


def build_ordered_writer(
    partitioned_df: DataFrame, sort_cols: Sequence[str], cols: Sequence[str]
) -> DataFrameWriter:
    """Return a writer for ``cols``, sorted by ``sort_cols`` (ascending, nulls first).

    The input must already be range-partitioned in the same order.
    """
    return (
        partitioned_df.sortWithinPartitions(*sort_cols)
        .select(*cols)
        .write.option("maxRecordsPerFile", 0)
    )


def read_ordered(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an ordered export and add ``row_no``, the 1-based row number across all files."""
    df = (
        spark.read.schema(schema)
        .parquet(folder)
        .select("*", "_metadata.file_name", "_metadata.row_index")
    )
    counts_df = df.groupBy("file_name").count()
    offsets_df = with_preceding_aggregates(
        counts_df, [], ["file_name"], None, rows_before=(F.sum, col("count"))
    )
    row_no = zero_if_null("rows_before") + col("row_index") + 1
    return df.join(materialize(offsets_df, "file-offsets"), "file_name").select(
        row_no.alias("row_no"), *schema.names
    )


def export_source_csv(
    df: DataFrame, layout: CsvLayout, folder: str, compressed: bool = False
) -> None:
    """Write a source table as CSV files with headers, in ingestion order and with nulls as empty fields.

    Timestamps use a fixed-width UTC format, so lexicographic order matches chronological order. With
    ``compressed``, the same output is split across small gzip files, each with its own header.
    """
    partitioned_df = range_partition_for_export(
        df, [INGEST_SEQ_COL], math.ceil(df.count() / _RECORDS_PER_RANGE)
    )
    writer = build_ordered_writer(partitioned_df, [INGEST_SEQ_COL], layout.fields.names)
    if compressed:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=_RECORDS_PER_COMPRESSED_FILE
        )
    writer.options(timeZone="UTC", **_CSV_DIALECT).csv(
        folder,
        header=True,
        emptyValue="",
        dateFormat="yyyy-MM-dd",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        lineSep="\n",
    )
