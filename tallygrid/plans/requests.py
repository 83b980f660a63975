"""Parse and expand requested reporting periods, whose string bounds may be malformed or reversed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, sequence

from tallygrid.functions.parsing import parse_day
from tallygrid.sources.shop import Shop


def parse_requests(requests: DataFrame) -> DataFrame:
    """Return each ``period_id`` with its ``first_day``, ``last_day`` and a ``valid`` flag set if both dates parse."""
    first_day = parse_day(col("period_start"))
    last_day = parse_day(col("period_end"))
    return requests.select(
        "period_id",
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        (first_day.isNotNull() & last_day.isNotNull()).alias("valid"),
    )


def expand_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request and ``date_id`` with a 1-based ``day_no``, skipping malformed or reversed requests."""
    return (
        parse_requests(requests)
        .where(col("first_day") <= col("last_day"))
        .select(
            "period_id",
            posexplode(sequence("first_day", "last_day")).alias("offset", "date_id"),
        )
        .select("period_id", "date_id", (col("offset") + 1).alias("day_no"))
    )


def period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar days of the shop's requested reporting periods."""
    return expand_requests(Shop(spark, data_dir).period_requests)
