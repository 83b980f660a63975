"""Expose published tables in the Spark catalog so they can be queried by name in SQL."""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygrid.sinks.published import PublishedTable
from tallygrid.storage import FileSystem

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogTable:
    """A catalog view, ``name``, over the latest committed build of the published table at ``location``.

    Spark's built-in catalog cannot overwrite a Parquet table atomically, but it can repoint a view.
    Each build is therefore registered as a separate table, and older ones are retained for active readers.
    The catalog does not persist across sessions, so the view name and location are saved to a metadata
    file in the warehouse directory for :func:`restore_views`. Tables in a scratch directory set
    ``lasting=False`` and write no metadata file.
    """

    spark: SparkSession
    name: str
    location: str
    lasting: bool = True

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+(\.\w+)*", self.name):
            raise ValueError(f"{self.name!r} is not a plain table name")

    def replace(self, df: DataFrame) -> int:
        row_count = PublishedTable(self.spark, self.location).replace(df)
        if self.lasting:
            self._note_location()
        self.attach()
        return row_count

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def attach(self) -> None:
        """Point the view at the latest build in storage, regardless of which session published it."""
        snapshot = PublishedTable(self.spark, self.location).snapshot()
        if not snapshot.version:
            raise FileNotFoundError(f"No table has been published at {self.location}")
        if schema_name := self.name.rpartition(".")[0]:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name}")
        build_table = f"{self.name}_{snapshot.build.partition('=')[2]}"
        if not self.spark.catalog.tableExists(build_table):
            build_dir = f"{self._qualified_location}/data/{snapshot.build}"
            self.spark.catalog.createTable(
                build_table, build_dir, "parquet", StructType.fromJson(snapshot.schema)
            )
        ddl_command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(f"{ddl_command} VIEW {self.name} AS SELECT * FROM {build_table}")

    def _note_location(self) -> None:
        metadata_path = f"{_view_metadata_dir(self.spark)}/view-{self.name}"
        filesystem = FileSystem(self.spark, metadata_path)
        if (
            not filesystem.exists(metadata_path)
            or filesystem.read_text(metadata_path) != self._qualified_location
        ):
            filesystem.create_text(
                metadata_path, self._qualified_location, overwrite=True
            )

    @property
    def _qualified_location(self) -> str:
        return FileSystem(self.spark, self.location).qualified(self.location)


def restore_views(spark: SparkSession) -> None:
    """Register all views saved in the warehouse directory with the current session."""
    metadata_dir = _view_metadata_dir(spark)
    filesystem = FileSystem(spark, metadata_dir)
    for metadata_file in filesystem.names_in(metadata_dir):
        location = filesystem.read_text(f"{metadata_dir}/{metadata_file}")
        if location and PublishedTable(spark, location).exists():
            CatalogTable(spark, metadata_file.removeprefix("view-"), location).attach()
        else:
            log.warning(
                "The table that %s/%s points at is gone", metadata_dir, metadata_file
            )


def _view_metadata_dir(spark: SparkSession) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tallygrid_views"
