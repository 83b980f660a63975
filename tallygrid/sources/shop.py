"""Access to a shop's source tables, stored in a single data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallygrid.schemas import INGESTIONS_SCHEMA, PERIOD_REQUESTS_SCHEMA, PRODUCTS_SCHEMA
from tallygrid.scratch import new_scratch_path
from tallygrid.sources.csv_archive import ARCHIVE_SCHEMA, restore_files
from tallygrid.sources.csv_delivery import CsvDelivery, CsvLayout, read_delivery
from tallygrid.sources.tables import open_table, read_table


@dataclass(frozen=True)
class Shop:
    """A data directory that stores each table as ``<name>.parquet``, either a file or a directory of files."""

    spark: SparkSession
    data_dir: str

    def path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def table(self, name: str) -> DataFrame:
        return open_table(self.spark, self.path(name))

    @cached_property
    def products(self) -> DataFrame:
        """The product catalog, with one row per ingested version of a product."""
        return read_table(self.spark, self.path("products"), PRODUCTS_SCHEMA)

    @cached_property
    def ingestions(self) -> DataFrame:
        """The sales records, with one row per ingested version of a sale."""
        return read_table(self.spark, self.path("sales_ingestions"), INGESTIONS_SCHEMA)

    @cached_property
    def period_requests(self) -> DataFrame:
        return read_table(
            self.spark, self.path("report_periods"), PERIOD_REQUESTS_SCHEMA
        )

    def archive(self, layout: CsvLayout) -> DataFrame:
        """Read the archived records of the delivered product or sales CSV files."""
        return read_table(self.spark, self.path(f"{layout.source}_csv"), ARCHIVE_SCHEMA)

    def restored_files(self, layout: CsvLayout) -> str:
        """Restore the archived files to a new scratch directory and return its path."""
        output_dir = new_scratch_path(self.spark, f"{layout.source}-files")
        restore_files(self.archive(layout), output_dir)
        return output_dir

    def delivery(self, layout: CsvLayout) -> CsvDelivery:
        return read_delivery(self.spark, self.restored_files(layout), layout)
