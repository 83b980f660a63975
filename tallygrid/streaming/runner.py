"""Run streaming jobs and replay stored data through them as file streams."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lpad
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallygrid.schemas import INGEST_SEQ_COL
from tallygrid.scratch import new_scratch_path
from tallygrid.storage import FileSystem

FILES_PER_BATCH = 10_000
REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from ``input_dir`` and its subdirectories. Files must be added atomically, by renaming."""
    # Raise maxFileAge: by default, Spark ignores files more than a week older than the newest one.
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(input_dir)


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their tables and checkpoint under ``job_dir``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the batches processed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every`` (e.g. ``"5 minutes"``). If unset, process available data and stop."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()


class Replay:
    """Simulates file arrival by moving files from a scratch directory into ``inbox`` in consecutive batches."""

    def __init__(self, spark: SparkSession, num_batches: int = REPLAY_BATCHES) -> None:
        scratch_dir = new_scratch_path(spark, "replay")
        self.batches = num_batches
        self.waiting = f"{scratch_dir}/waiting"
        self.inbox = f"{scratch_dir}/inbox"
        self._files = FileSystem(spark, scratch_dir)
        self._files.make_folder(self.inbox)

    @classmethod
    def of_table(cls, df: DataFrame, num_batches: int = REPLAY_BATCHES) -> "Replay":
        """Stage a source table for replay in ingestion order, split into batches of roughly equal size."""
        replay = cls(df.sparkSession, num_batches)
        quantiles = df.approxQuantile(
            INGEST_SEQ_COL, [i / num_batches for i in range(num_batches)], 0.01
        )
        if not quantiles:
            # Stage one batch even for an empty table, so that the job publishes an empty result.
            df.write.parquet(f"{replay.waiting}/empty")
            return replay
        batch_index = sum(
            ((col(INGEST_SEQ_COL) > bound).cast("int") for bound in quantiles[1:]),
            lit(0),
        )
        df.withColumn("delivery", lpad(batch_index, 9, "0")).write.partitionBy(
            "delivery"
        ).parquet(replay.waiting)
        return replay

    def deliver(self, batch_index: int) -> None:
        """Move one batch into the inbox, dividing the staged files evenly among the remaining batches."""
        pending_names = self._files.names_in(self.waiting)
        for name in pending_names[
            : -(-len(pending_names) // (self.batches - batch_index))
        ]:
            if not self._files.rename(f"{self.waiting}/{name}", f"{self.inbox}/{name}"):
                raise OSError(f"Could not move {name} into {self.inbox}")


def run_replays(
    job: StreamJob, replays: Sequence[Replay], streams: Sequence[DataFrame]
) -> DataFrame:
    """Replay the batches in order. The job stops after each batch and resumes from its checkpoint."""
    for batch_index in range(replays[0].batches):
        for replay in replays:
            replay.deliver(batch_index)
        job.start(*streams).awaitTermination()
    return job.result()


def replay_tables(
    job: StreamJob, *tables: DataFrame, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Backfill a job's tables by replaying source tables as streams, and return its result."""
    replays = [Replay.of_table(table, num_batches) for table in tables]
    streams = [
        read_file_stream(job.spark, replay.inbox, table.schema)
        for replay, table in zip(replays, tables)
    ]
    return run_replays(job, replays, streams)
