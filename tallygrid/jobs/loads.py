"""Load delivered CSV files into typed tables and deduplicate sales ingestions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from tallygrid.functions.numeric import zero_if_null
from tallygrid.plans.sales import SALE_VERSION_COLUMNS, current_sales
from tallygrid.schemas import INGEST_SEQ_COL, INSERT_TIMESTAMP_COL
from tallygrid.scratch import new_scratch_path
from tallygrid.sinks import Target
from tallygrid.sinks.published import PublishedTable
from tallygrid.sources.csv_delivery import (
    PRODUCT_FILES,
    SALES_FILES,
    CsvLayout,
    read_delivery,
)
from tallygrid.sources.shop import Shop


def load_csv(
    spark: SparkSession, paths: str | Sequence[str], layout: CsvLayout, target: Target
) -> int:
    """Publish typed records from valid files and log each rejected file with the reason.

    Rows retain their source file, row number and ingestion order, so the table can be used as a build source.
    """
    delivery = read_delivery(spark, paths, layout)
    delivery.log_refusals()
    return target.replace(delivery.sound_rows())


def take_in(
    spark: SparkSession, manifest: Sequence[str], layout: CsvLayout, target: Target
) -> DataFrame:
    """Read exactly the files in ``manifest``, publish the valid ones and return a load summary for the sender.

    The summary has one row per ``file`` with its ``status`` (``loaded`` or an error status) and the error
    message in ``refusal``. Loaded files also have control totals: ``data_rows``, ``stamped_rows`` (rows with a
    valid timestamp) and ``text_length`` (characters in the free-text field). Bad files never fail the job.
    """
    delivery = read_delivery(spark, manifest, layout, refuse_unreadable=True)
    delivery.log_refusals()
    target.replace(delivery.sound_rows())

    totals = delivery.sound_rows().groupBy("file")
    totals = totals.agg(
        count(INSERT_TIMESTAMP_COL).alias("stamped_rows"),
        F.sum(length(layout.text_field)).alias("text_length"),
    )
    is_loaded = col("sound")
    return delivery.files.join(totals, "file", "left").select(
        "file",
        when(is_loaded, "loaded").otherwise(col("status")).alias("status"),
        "refusal",
        *(
            when(is_loaded, zero_if_null(name)).alias(name)
            for name in ("data_rows", "stamped_rows", "text_length")
        ),
    )


def compact_sales(ingestions: DataFrame, target: Target) -> int:
    """Publish the latest version of each sale, with its row count before deduplication in ``ingestions``."""
    return target.replace(
        current_sales(ingestions, SALE_VERSION_COLUMNS, ingestions=count("*"))
    )


def _load_and_read(shop: Shop, layout: CsvLayout) -> DataFrame:
    table = PublishedTable(
        shop.spark, new_scratch_path(shop.spark, f"{layout.source}-load")
    )
    load_csv(shop.spark, shop.restored_files(layout), layout, table)
    return table.read().drop("file", INGEST_SEQ_COL)


def product_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop's delivered product files and read the table back."""
    return _load_and_read(Shop(spark, data_dir), PRODUCT_FILES)


def sales_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop's delivered sales files and read the table back."""
    return _load_and_read(Shop(spark, data_dir), SALES_FILES)


def latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the shop's sales ingestions and read the table back."""
    table = PublishedTable(spark, new_scratch_path(spark, "latest-sales"))
    compact_sales(Shop(spark, data_dir).ingestions, table)
    return table.read()
