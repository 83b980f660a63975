"""Build small tables from plain tuples."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrid.schemas import (
    INGESTIONS_SCHEMA,
    PERIOD_REQUESTS_SCHEMA,
    PRODUCTS_SCHEMA,
    REVENUE_TABLE_SCHEMA,
)
from tallygrid.sources.csv_archive import ARCHIVE_SCHEMA

SHOP_SCHEMAS = {
    "products": PRODUCTS_SCHEMA,
    "sales_ingestions": INGESTIONS_SCHEMA,
    "product_csv": ARCHIVE_SCHEMA,
    "sales_csv": ARCHIVE_SCHEMA,
    "old_revenue_sql": REVENUE_TABLE_SCHEMA,
    "old_revenue_csv": REVENUE_TABLE_SCHEMA,
    "report_periods": PERIOD_REQUESTS_SCHEMA,
}


def jan(day: int) -> date:
    return date(2025, 1, day)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def with_ingest_seq(rows: Iterable[Sequence]) -> list[tuple]:
    """Prepend an increasing, non-contiguous ``ingest_seq`` to each row."""
    return [(7 * row_no, *row) for row_no, row in enumerate(rows, start=1)]


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def products(spark: SparkSession, prices: Iterable[tuple]) -> DataFrame:
    """Build a products DataFrame from ``(sku_id, price)`` pairs."""
    return make_df(
        spark,
        with_ingest_seq((sku, "", price, None) for sku, price in prices),
        PRODUCTS_SCHEMA,
    )


def ingestions(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Ingestions from ``(sku_id, order_id, sales, orderdate_utc, insert_timestamp_utc)``, in arrival order."""
    return make_df(spark, with_ingest_seq(rows), INGESTIONS_SCHEMA)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    rows = zip(*(column.to_pylist() for column in df.toArrow().columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_archive_rows(files: dict[int, list[str]]) -> list[tuple]:
    """Build archive rows from each file's records, using non-contiguous record numbers."""
    return [
        (file_id, 3 * index + 5, text)
        for file_id, records in files.items()
        for index, text in enumerate(records)
    ]


def write_shop(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the shop tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SHOP_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
