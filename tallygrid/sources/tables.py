"""Read source tables, validate their columns and cast them to their declared schemas."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructField, StructType, TimestampNTZType

from tallygrid.errors import SourceError
from tallygrid.functions.parsing import parse_as
from tallygrid.schemas import INGEST_SEQ_COL, DATE, STRING, TIMESTAMP

# Error message substrings that identify a missing source and an unreadable source, respectively.
_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")
_READ_ERRORS = (
    "FAILED_READ_FILE",
    "UNABLE_TO_INFER_SCHEMA",
    f"{SourceError.__name__}: ",
)


@contextmanager
def reading(source: str) -> Iterator[None]:
    """Translate Spark errors to ``FileNotFoundError`` (missing source) or ``SourceError`` (unreadable source)."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        for line in str(error).splitlines():
            if any(marker in line for marker in _NOT_FOUND_ERRORS):
                raise FileNotFoundError(
                    f"Source {source} was not found: {line}"
                ) from error
            if any(marker in line for marker in _READ_ERRORS):
                raise SourceError(
                    f"Source {source} could not be read: {line}"
                ) from error
        raise


def open_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a table as stored. ``location`` is a Parquet path if it has a slash, otherwise a catalog table name."""
    with reading(location):
        return (
            spark.read.parquet(location) if "/" in location else spark.table(location)
        )


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    return conform_to_schema(open_table(spark, location), schema, location)


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the schema's columns case-insensitively and cast them to the declared types.

    All missing columns are reported in a single error. Only the ingest sequence column is optional:
    without it, timestamp ties are broken by row values.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    missing_columns = [
        name
        for name in schema.names
        if name not in source_fields and name != INGEST_SEQ_COL
    ]
    if missing_columns:
        raise SourceError(
            f"Source {source} lacks the required column(s) {', '.join(missing_columns)}"
        )
    return df.select(
        [
            (
                _cast_column(source_fields[field.name], field.dataType).alias(
                    field.name
                )
                if field.name in source_fields
                else lit(0).cast(field.dataType).alias(field.name)
            )
            for field in schema
        ]
    )


def _cast_column(source_field: StructField, target_type: DataType) -> Column:
    column = col(source_field.name)
    if target_type in (DATE, TIMESTAMP) and source_field.dataType == STRING:
        return parse_as(column, target_type)
    if target_type == TIMESTAMP and source_field.dataType == TimestampNTZType():
        return parse_as(column.cast(STRING), target_type)
    return column if source_field.dataType == target_type else column.cast(target_type)
