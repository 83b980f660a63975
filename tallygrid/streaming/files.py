"""Ingest sales files as they arrive, quarantining invalid records instead of failing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tallygrid.functions.numeric import zero_if_null
from tallygrid.schemas import INGEST_SEQ_COL, INSERT_TIMESTAMP_COL
from tallygrid.scratch import new_scratch_path
from tallygrid.sinks.published import PublishedTable
from tallygrid.sources.csv_archive import restore_files
from tallygrid.sources.csv_delivery import SALES_FILES, complaint, read_delivery
from tallygrid.sources.csv_files import list_files, natural_order
from tallygrid.sources.shop import Shop
from tallygrid.streaming.runner import (
    FILES_PER_BATCH,
    Replay,
    StreamJob,
    run_replays,
    read_file_stream,
)

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_LEDGER_SCHEMA = (
    "file STRING, file_id BIGINT, header_ok BOOLEAN, loaded_rows BIGINT, quarantined_rows BIGINT,"
    " loaded_units BIGINT, newest_stamp TIMESTAMP, file_fault STRING"
)
# Each batch gets its own range of ingest sequence numbers, which preserves arrival order across batches.
_INGEST_SEQ_BATCH_STRIDE = 10**12


class SalesFileLoader(StreamJob):
    """Appends valid records to ``sales``, invalid records to ``quarantine`` and per-file counts to ``ledger``.

    A record is rejected if its file is missing a column, or if a numeric field or its order date is invalid.
    An invalid timestamp is loaded as null. An empty or unreadable file produces no records, and
    its ledger row gives the reason.
    """

    def __init__(self, spark: SparkSession, job_dir: str, inbox: str) -> None:
        super().__init__(spark, job_dir)
        self.inbox = inbox
        self.sales = PublishedTable(spark, f"{job_dir}/sales")
        self.quarantine = PublishedTable(spark, f"{job_dir}/quarantine")
        self.ledger = PublishedTable(spark, f"{job_dir}/ledger")

    def watch(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the ``path`` of each new file in the inbox. The CSV reader loads the contents separately."""
        return read_file_stream(
            self.spark, self.inbox, _BINARY_FILE_SCHEMA, "binaryFile", files_per_batch
        ).select("path")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # This collects at most files_per_batch paths. Sort them so that row numbering is deterministic on replay.
        paths = sorted(
            [*(row.path for row in batch_df.collect()), *self._new_empty_files()],
            key=natural_order,
        )
        if not paths:
            return
        delivery = read_delivery(self.spark, paths, SALES_FILES, refuse_unreadable=True)
        rejection_reason = coalesce(
            "file_fault", "number_fault", complaint(SALES_FILES.fields["orderdate_utc"])
        )
        valid_df = delivery.typed(delivery.records.where(rejection_reason.isNull()))

        file_totals = valid_df.groupBy("file").agg(
            count("*").alias("rows"),
            F.sum("sales").alias("units"),
            F.max(INSERT_TIMESTAMP_COL).alias("newest_stamp"),
        )
        ledger_entries = delivery.files.join(file_totals, "file", "left").select(
            "file",
            "file_id",
            "header_ok",
            zero_if_null("rows").alias("loaded_rows"),
            (col("data_rows") - zero_if_null("rows")).alias("quarantined_rows"),
            zero_if_null("units").alias("loaded_units"),
            "newest_stamp",
            "file_fault",
        )
        self.sales.append(
            valid_df.withColumn(
                INGEST_SEQ_COL,
                col(INGEST_SEQ_COL) + batch_id * _INGEST_SEQ_BATCH_STRIDE,
            ),
            batch_id,
        )
        self.quarantine.append(delivery.rejected(rejection_reason), batch_id)
        self.ledger.append(ledger_entries, batch_id)

    def result(self) -> DataFrame:
        return (
            self.ledger.read()
            if self.ledger.exists()
            else self.spark.createDataFrame([], _LEDGER_SCHEMA)
        )

    def _new_empty_files(self) -> set[str]:
        """Find zero-byte files not yet in the ledger. They trigger a batch, but Spark omits them from its rows."""
        empty_files = {
            file.uri for file in list_files(self.spark, self.inbox) if file.size == 0
        }
        return empty_files and empty_files - {
            row.file
            for row in self.result().where(col("file").isin(empty_files)).collect()
        }


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the shop's archived sales files, ingest them as a stream and return the ledger."""
    replay = Replay(spark)
    restore_files(Shop(spark, data_dir).archive(SALES_FILES), replay.waiting)
    loader = SalesFileLoader(
        spark, new_scratch_path(spark, "file-loader"), replay.inbox
    )
    return run_replays(loader, [replay], [loader.watch()]).drop("file", "file_fault")
