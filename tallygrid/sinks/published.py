"""A versioned Parquet table with atomic commits, so readers never see a partial build.

Spark's ``overwrite`` mode deletes the old files before writing the new ones, so a failure loses the
table. Instead, each build is written to its own directory and then committed by a single rename,
which adds a versioned manifest listing the table's data directories::

    <path>/data/build=<id>/[<column>=<value>/]part-*.parquet
    <path>/versions/<number>/manifest.json

Commits are lock-free, so a killed writer requires no cleanup before the next run. The file system
must support atomic directory renames, as HDFS, local disks and hierarchical object stores do.
"""

import json
import logging
import random
import time
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from posixpath import basename

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallygrid.errors import ConcurrentUpdateError, TableBusyError
from tallygrid.schemas import require_schema
from tallygrid.storage import WRITER_TIMEOUT_SECONDS, FileSystem

log = logging.getLogger(__name__)

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version. Version 0 means the table has never been published."""

    version: int = 0
    build: str | None = None
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    last_batch: int | None = None
    # Number of rows written by each build that this version references.
    row_counts: dict[str, int] = field(default_factory=dict)

    def has_batch(self, batch: int | None) -> bool:
        return (
            batch is not None
            and self.last_batch is not None
            and batch <= self.last_batch
        )

    def written_partitions(self) -> list[str]:
        """Return the partition values for which this version added rows."""
        return [
            folder.rpartition("=")[2]
            for folder in self.folders
            if folder.startswith(f"{self.build}/")
        ]


class PublishedTable:
    """A versioned table at ``path``, optionally partitioned by a date or integer column.

    Updates accept a ``batch`` ID, which must be strictly increasing. Batches that are already
    committed are skipped, so a restarted job can retry its last step idempotently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        wait_seconds: float = WRITER_TIMEOUT_SECONDS,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.wait_seconds = wait_seconds
        # Commit duration of this writer's last overwrite, excluding the time spent writing data files.
        self.waited_seconds = 0.0
        self._files = FileSystem(spark, path)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot for ``version`` directly from storage, defaulting to the latest."""
        if version is None:
            version = self._newest_version()
        if not version:
            return Snapshot()
        return Snapshot(
            **json.loads(
                self._files.read_text(f"{self.path}/versions/{version}/manifest.json")
            )
        )

    def exists(self) -> bool:
        return self._newest_version() > 0

    def read(
        self, snapshot: Snapshot | None = None, partitions: Iterable | None = None
    ) -> DataFrame:
        """Read a snapshot, optionally pruned to ``partitions``. Later commits do not affect the result."""
        snapshot = snapshot or self.snapshot()
        if not snapshot.version:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        folders = snapshot.folders
        if partitions is not None:
            partition_names = {
                _partition_name(snapshot.partition_by, value) for value in partitions
            }
            folders = [
                folder
                for folder in folders
                if _parse_partition_name(folder) in partition_names
            ]
        schema = StructType.fromJson(snapshot.schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        ).select(*schema.names)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the row count. Concurrent overwrites are last-writer-wins."""
        staged = self._write(df)
        start_time = time.monotonic()
        while not self._publish(replace(staged, version=self.snapshot().version + 1)):
            retry_delay = random.uniform(0.01, 0.1)
            if time.monotonic() - start_time + retry_delay >= self.wait_seconds:
                self._files.discard(f"{self.path}/data/{staged.build}")
                raise TableBusyError(
                    f"Other writers kept {self.path} busy for {self.wait_seconds} seconds"
                )
            time.sleep(retry_delay)
        self.waited_seconds = time.monotonic() - start_time
        return staged.row_counts[staged.build]

    def update(
        self,
        base: Snapshot,
        df: DataFrame,
        replacing: Iterable | None,
        batch: int | None = None,
    ) -> int:
        """Commit ``df`` on top of ``base``, overwriting the partitions in ``replacing`` (``None`` means all).

        ``df`` may be derived from ``base``, so the update fails if another writer has committed since.
        """
        if base.has_batch(batch):
            return 0
        retained_folders = []
        if base.version and replacing is not None:
            require_schema(
                df, StructType.fromJson(base.schema), f"An update of {self.path}"
            )
            if base.partition_by != self.partition_by:
                raise ValueError(
                    f"{self.path} is partitioned by {base.partition_by}, not {self.partition_by}"
                )
            overwritten = {
                _partition_name(self.partition_by, value) for value in replacing
            }
            retained_folders = [
                folder
                for folder in base.folders
                if _parse_partition_name(folder) not in overwritten
            ]
        return self._succeed(
            base, retained_folders, df, base.last_batch if batch is None else batch
        )

    def compact(
        self,
        base: Snapshot,
        builds: list[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Compact the given builds of ``base`` into a single build by applying ``merge_fn`` to their rows."""
        to_compact = [
            folder for folder in base.folders if _parse_build_id(folder) in builds
        ]
        to_retain = [
            folder for folder in base.folders if _parse_build_id(folder) not in builds
        ]
        return self._succeed(
            base,
            to_retain,
            merge_fn(self.read(replace(base, folders=to_compact))),
            base.last_batch,
        )

    def append(self, df: DataFrame, batch: int | None = None) -> int:
        return self.update(self.snapshot(), df, replacing=(), batch=batch)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> int:
        """Rewrite the partitions affected by ``df``, applying ``merge_fn`` to the union of existing and new rows."""
        base = self.snapshot()
        if base.has_batch(batch):
            return 0
        partitions = (
            collect_partition_values(df, self.partition_by)
            if base.version and self.partition_by
            else None
        )
        if base.version:
            df = self.read(base, partitions).unionByName(df)
        return self.update(base, merge_fn(df), partitions, batch)

    def obsolete_builds(self, keep_versions: int = 2) -> list[str]:
        """List the build directories not referenced by the last ``keep_versions`` versions, for retention cleanup.

        Builds that are still being written are also listed, so only delete old ones.
        """
        latest = self._newest_version()
        snapshots = (
            self.snapshot(version)
            for version in range(max(latest - keep_versions, 0) + 1, latest + 1)
        )
        referenced_builds = {
            _parse_build_id(folder)
            for snapshot in snapshots
            for folder in snapshot.folders
        }
        builds = self._files.names_in(f"{self.path}/data")
        return [
            f"{self.path}/data/{build}"
            for build in builds
            if build not in referenced_builds
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(f"{self.path}/versions/{version}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _succeed(
        self,
        base: Snapshot,
        retained_folders: list[str],
        df: DataFrame,
        last_batch: int | None,
    ) -> int:
        """Commit the version after ``base``, consisting of ``retained_folders`` and a new build from ``df``."""
        staged = self._write(df)
        live_builds = set(map(_parse_build_id, retained_folders))
        counts = {
            build: count
            for build, count in base.row_counts.items()
            if build in live_builds
        } | staged.row_counts
        new_snapshot = replace(
            staged, folders=retained_folders + staged.folders, row_counts=counts
        )
        if not self._publish(
            replace(new_snapshot, version=base.version + 1, last_batch=last_batch)
        ):
            self._files.discard(f"{self.path}/data/{staged.build}")
            raise ConcurrentUpdateError(
                f"{self.path} changed after version {base.version} was read"
            )
        return counts[staged.build]

    def _write(self, df: DataFrame) -> Snapshot:
        """Write ``df`` as a new build and return an uncommitted snapshot containing only that build."""
        # The letter prefix stops Spark from inferring a numeric type for the build ID.
        build_dir = self._files.new_path(f"{self.path}/data/build=b")
        build = basename(build_dir)
        partition_cols = [self.partition_by] if self.partition_by else []
        if partition_cols:
            # Rebalance to avoid small files and to spread skewed partitions across tasks.
            df = df.hint("rebalance", *partition_cols)
        observation = Observation()
        try:
            df.observe(observation, F.count("*").alias("rows")).write.partitionBy(
                partition_cols
            ).parquet(build_dir)
        except Exception:
            self._files.discard(build_dir)
            raise
        row_count = observation.get["rows"]
        log.info("Wrote %d rows for %s", row_count, self.path)
        folders = (
            [f"{build}/{name}" for name in self._files.names_in(build_dir)]
            if partition_cols
            else [build]
        )
        return Snapshot(
            0,
            build,
            df.schema.jsonValue(),
            self.partition_by,
            folders,
            row_counts={build: row_count},
        )

    def _publish(self, snapshot: Snapshot) -> bool:
        """Try to commit the snapshot and return whether it succeeded. Only one writer can commit each version."""
        staging_dir = self._files.new_path(f"{self.path}/versions/_draft-")
        version_dir = f"{self.path}/versions/{snapshot.version}"
        self._files.create_text(
            f"{staging_dir}/manifest.json", json.dumps(asdict(snapshot))
        )
        if self._files.exists(version_dir) or not self._files.rename(
            staging_dir, version_dir
        ):
            self._files.discard(staging_dir)
            return False
        # If a concurrent writer just created the target, the rename moves the staging directory
        # inside it instead of failing, so check which build was committed.
        return self.snapshot(snapshot.version).build == snapshot.build


def collect_partition_values(df: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct partition values as strings. The result is small: one value per directory."""
    return [
        row[0]
        for row in df.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    ]


def _partition_name(column: str | None, value: object) -> str:
    if column is None:
        raise ValueError(
            f"There is no partition {value} in a table that is not partitioned"
        )
    return f"{column}={_NULL_PARTITION if value is None else value}"


def _parse_build_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_name(folder: str) -> str:
    return folder.partition("/")[2]
