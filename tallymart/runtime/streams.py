"""Helpers for running checkpointed streaming queries."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tallymart.runtime.folders import Folder
from tallymart.runtime.session import (
    ROCKSDB_PROVIDER,
    STATE_STORE_SETTING,
    session_default,
)

BatchHandler = Callable[[DataFrame, int], None]
ReportHandler = Callable[[StreamingQueryProgress], None]

_CLAIM_PREFIX = "_claim-"
_POLL_SECONDS = 5
_start_lock = Lock()


def current_stream_id(spark: SparkSession) -> str | None:
    """Return this thread's streaming query ID, if any. The ID identifies the checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


class ForeignStreamError(RuntimeError):
    """A stream tried to write a table that another checkpoint has been filling."""

    def __init__(self, path: str):
        super().__init__(
            f"{path} was filled under another checkpoint; "
            "resume with that checkpoint or write to a new location"
        )


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger used to run a streaming query.

    By default, the query processes all available data and stops, which suits scheduled jobs. Set
    ``every`` to a trigger interval, such as ``"30 seconds"``, to keep it running.
    """

    checkpoint: str
    every: str | None = None

    def until_done(
        self, writer: DataStreamWriter, report: ReportHandler | None = None
    ) -> None:
        """Run the query until it terminates. A failed batch raises and is retried on the next run.

        Uses the RocksDB state store unless the session configures another provider. ``report``
        is called with the progress of each completed batch.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _start_lock, session_default(
            writer._spark, STATE_STORE_SETTING, ROCKSDB_PROVIDER
        ):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            terminated, last_reported_id = False, -1
            while not terminated:
                terminated = query.awaitTermination(_POLL_SECONDS)
                for progress in query.recentProgress if report else ():
                    if (
                        progress.batchId > last_reported_id
                        and "addBatch" in progress.durationMs
                    ):
                        report(progress)
                        last_reported_id = progress.batchId
        finally:
            query.stop()

    def claim(self, folder: Folder) -> None:
        """Bind an output folder to this checkpoint by writing the same marker file to both.

        Raises ``ForeignStreamError`` if the folder has data or a marker from another writer.
        """
        checkpoint = Folder(folder.spark, self.checkpoint)
        markers = (
            name for name in checkpoint.names() if name.startswith(_CLAIM_PREFIX)
        )
        marker = next(markers, f"{_CLAIM_PREFIX}{uuid.uuid4().hex}")
        if (folder / marker).exists():
            return
        if folder.has_data() or any(
            name.startswith(_CLAIM_PREFIX) for name in folder.names()
        ):
            raise ForeignStreamError(folder.path)
        checkpoint.mark(marker)
        folder.mark(marker)

    def into_folder(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append the stream to a dedicated Parquet folder with exactly-once semantics.

        In a shared folder, Spark's file sink would skip batch IDs committed under another
        checkpoint and hide any other files from readers.
        """
        self.claim(Folder(df.sparkSession, path))
        writer = df.writeStream.format("parquet").option("path", path)
        self.until_done(writer.partitionBy(*partition_by))

    def each_batch(
        self,
        df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        report: ReportHandler | None = None,
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID. The handler must be idempotent."""
        self.until_done(
            df.writeStream.outputMode(output_mode).foreachBatch(handler), report
        )
