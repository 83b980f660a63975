"""Declared schemas of the tables that the jobs read and write."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallygrid.errors import SchemaError

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Business key that identifies a sale across repeated ingestions.
SALE_KEY = ("sku_id", "order_id", "orderdate_utc")
# Record version in source tables, and build timestamp in revenue tables.
INSERT_TIMESTAMP_COL = "insert_timestamp_utc"
# Sequence number giving the arrival order of source rows.
INGEST_SEQ_COL = "ingest_seq"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRODUCT_FIELDS = build_schema(
    sku_id=BIGINT, sku_description=STRING, price=DOUBLE, insert_timestamp_utc=TIMESTAMP
)
SALE_FIELDS = build_schema(
    sku_id=BIGINT,
    order_id=STRING,
    sales=BIGINT,
    orderdate_utc=DATE,
    insert_timestamp_utc=TIMESTAMP,
)
PRODUCTS_SCHEMA = StructType([StructField(INGEST_SEQ_COL, BIGINT), *PRODUCT_FIELDS])
INGESTIONS_SCHEMA = StructType([StructField(INGEST_SEQ_COL, BIGINT), *SALE_FIELDS])
PERIOD_REQUESTS_SCHEMA = build_schema(
    period_id=BIGINT, period_start=STRING, period_end=STRING
)

REPORT_SCHEMA = build_schema(
    sku_id=STRING, date_id=DATE, price=DOUBLE, sales=BIGINT, revenue=DOUBLE
)
REVENUE_TABLE_SCHEMA = StructType(
    [*REPORT_SCHEMA, StructField(INSERT_TIMESTAMP_COL, TIMESTAMP)]
)


def require_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Return ``df`` if its column names, order and types match ``schema``; otherwise raise ``SchemaError``."""
    actual = df.schema.simpleString()
    expected = schema.simpleString()
    if actual != expected:
        raise SchemaError(f"{name} has the schema {actual}, expected {expected}")
    return df
