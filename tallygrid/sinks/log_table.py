"""A keyed merge-on-read table for streaming upserts, with write cost proportional to batch size."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators.skew import join_lookup
from tallygrid.sinks.published import PublishedTable, Snapshot

BUILDS_PER_COMPACTION = 8


class LogTable:
    """A table that appends batches to ``log`` and merges the rows for each key with ``merge_fn`` on read.

    ``merge_fn`` must be commutative and associative, like a sum or taking the latest version: the result
    cannot depend on row order or on which rows were already merged. This allows size-tiered compaction.
    A row is only rewritten into a build at least twice as large, so a few late-arriving rows never
    trigger a rewrite of a large build, and the number of builds grows logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
    ) -> None:
        self.log = PublishedTable(spark, path, partition_by)
        self._resolve = merge_fn

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it is already committed, then compact the log if needed."""
        self.log.append(self._resolve(df), batch_id)
        snapshot = self.log.snapshot()
        if builds := _worth_compacting(snapshot.row_counts):
            self.log.compact(snapshot, builds, self._resolve)

    def read(self) -> DataFrame:
        return self._resolve(self.log.read())

    def read_batch(self, batch_id: int) -> tuple[DataFrame, Snapshot]:
        """Return the merged rows that a batch added and the log snapshot from just before its commit."""
        current = self.log.snapshot()
        # Walk back to the version that added the batch, since compactions may have followed it.
        while current.version and (
            previous := self.log.snapshot(current.version - 1)
        ).has_batch(batch_id):
            current = previous
        if current.last_batch != batch_id:
            raise ValueError(f"{self.log.path} has not taken in batch {batch_id}")
        added_folders = sorted(set(current.folders) - set(previous.folders))
        return self.log.read(replace(current, folders=added_folders)), previous

    def read_keys(
        self,
        keys_df: DataFrame,
        key_cols: Sequence[str],
        partitions: Iterable | None = None,
        snapshot: Snapshot | None = None,
    ) -> DataFrame:
        """Return the merged rows for the keys in ``keys_df``, using the latest snapshot by default.

        ``keys_df`` must have one row per key. Other keys are filtered out before merging.
        """
        log_df = self.log.read(snapshot, partitions)
        return self._resolve(
            join_lookup(
                log_df,
                keys_df.select(*key_cols),
                key_cols,
                "left_semi",
                nulls_match=True,
            )
        )


def _worth_compacting(row_counts: dict[str, int]) -> list[str]:
    """Select as many builds as possible, smallest first, such that none holds over half of the selected rows.

    Return an empty list if fewer than ``BUILDS_PER_COMPACTION`` qualify.
    """
    builds = sorted(row_counts, key=row_counts.get)
    while builds and 2 * row_counts[builds[-1]] > sum(map(row_counts.get, builds)):
        builds.pop()
    return builds if len(builds) >= BUILDS_PER_COMPACTION else []
