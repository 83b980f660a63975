"""Profile source columns for nulls, blanks, distinct values and skew."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trim, when
from pyspark.sql.types import StructField

from tallygrid.functions.numeric import total, zero_if_null
from tallygrid.schemas import INGEST_SEQ_COL, STRING
from tallygrid.sources.shop import Shop


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact counts per column; ``top_count`` is the frequency of its most common non-null value.

    Each column is scanned and aggregated separately in its native type, so no column is read twice.
    """
    return reduce(
        DataFrame.unionByName, (_profile_column(df, field) for field in df.schema)
    )


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value, row_count = col("value"), col("count")
    is_blank = trim(value) == "" if field.dataType == STRING else lit(False)
    frequencies = df.groupBy(col(field.name).alias("value")).count()
    return frequencies.agg(
        lit(field.name).alias("column_name"),
        total(row_count).alias("row_count"),
        total(when(value.isNull(), row_count)).alias("null_count"),
        total(when(is_blank, row_count)).alias("blank_count"),
        count(value).alias("distinct_count"),
        zero_if_null(F.max(when(value.isNotNull(), row_count))).alias("top_count"),
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the shop's two source tables."""
    shop = Shop(spark, data_dir)
    profiles = (
        profile_columns(df.drop(INGEST_SEQ_COL)).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in {
            "products": shop.products,
            "sales_ingestions": shop.ingestions,
        }.items()
    )
    return reduce(DataFrame.unionByName, profiles)
