"""Persist per-batch progress metrics for the staging stream.

Spark's built-in progress reports are lost when the process exits and do not track rejected lines.
"""

import json
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tallymart.functions.amounts import sum_or_zero
from tallymart.functions.clock import MICROS_PER_SECOND, from_epoch_micros
from tallymart.operators.star import is_accepted
from tallymart.schemas import build_schema
from tallymart.sources.batch_table import BatchTable
from tallymart.sources.topics import FolderTopic, Topic

_OFFSET_RANGE_SCHEMA = build_schema(
    msg_partition=IntegerType(), first_offset=LongType(), last_offset=LongType()
)
BATCH_PROGRESS_SCHEMA = build_schema(
    batch_id=LongType(),
    run_id=StringType(),
    started_at=TimestampNTZType(),
    duration_ms=LongType(),
    accepted_lines=LongType(),
    rejected_lines=LongType(),
    backlog=LongType(),
    newest_message=TimestampNTZType(),
    offsets=ArrayType(_OFFSET_RANGE_SCHEMA),
)
_REPORTED_LAG_SCHEMA = build_schema(batch_id=LongType(), behind=LongType())


def compute_offset_lag(
    latest: Mapping[str, Mapping], consumed: Mapping[str, Mapping]
) -> int:
    """Return the total lag between two sets of Kafka offsets, keyed by topic and partition."""
    return sum(
        max(offset - consumed.get(topic, {}).get(partition, 0), 0)
        for topic, offsets in latest.items()
        for partition, offset in offsets.items()
    )


@dataclass
class ProgressLog:
    """A log with one row per batch, persisted across restarts; each restart gets a new ``run_id``.

    ``backlog`` is the number of messages on the topic not yet consumed by a logged batch.
    For a folder topic, each file is counted once per run. For a broker, it comes from offsets
    reported just after the batch, so it stays null if the process crashes at that point.
    """

    topic: Topic
    path: str
    _counted_files: set[str] = field(default_factory=set, init=False, repr=False)
    _received: int = field(default=0, init=False, repr=False)

    @property
    def _table(self) -> BatchTable:
        return BatchTable(
            self.topic.spark, f"{self.path}/batches", BATCH_PROGRESS_SCHEMA
        )

    @property
    def _reports(self) -> BatchTable:
        return BatchTable(
            self.topic.spark, f"{self.path}/reports", _REPORTED_LAG_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return the metrics for all logged batches."""
        batches = self._table.read().join(self._reports.read(), "batch_id", "left")
        return batches.withColumn("backlog", coalesce("backlog", "behind")).drop(
            "behind"
        )

    def note_report(self, report: StreamingQueryProgress) -> None:
        """Store the Kafka offset lag from Spark's progress report for a completed batch."""
        source = json.loads(report.json)["sources"][0]
        if not isinstance(self.topic, FolderTopic) and source.get("latestOffset"):
            lag = compute_offset_lag(source["latestOffset"], source["endOffset"])
            lag_df = self.topic.spark.range(1).select(lit(report.batchId), lit(lag))
            self._reports.append(
                lag_df.toDF(*_REPORTED_LAG_SCHEMA.names), report.batchId
            )

    def record(
        self, decoded: DataFrame, batch_id: int, run_id: str, start_time: float
    ) -> None:
        """Log the metrics for a completed batch. ``start_time`` is in Unix epoch seconds."""
        duration_ms = int(1000 * (time.time() - start_time))
        partition_metrics = decoded.groupBy("msg_partition").agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.max("msg_timestamp").alias("newest"),
            count("*").alias("lines"),
            count_if(is_accepted()).alias("accepted"),
        )
        batch_metrics = partition_metrics.agg(
            lit(batch_id).alias("batch_id"),
            lit(run_id).alias("run_id"),
            from_epoch_micros(lit(int(start_time * MICROS_PER_SECOND))).alias(
                "started_at"
            ),
            lit(duration_ms).alias("duration_ms"),
            sum_or_zero("accepted").alias("accepted_lines"),
            sum_or_zero(col("lines") - col("accepted")).alias("rejected_lines"),
            (lit(self._waiting()) - sum_or_zero("lines")).alias("backlog"),
            F.max("newest").alias("newest_message"),
            sort_array(collect_list(struct(*_OFFSET_RANGE_SCHEMA.names))).alias(
                "offsets"
            ),
        )
        total_consumed = col("accepted_lines") + col("rejected_lines") + self._taken()
        self._table.append(
            batch_metrics,
            batch_id,
            note=lambda df: {"taken": df.select(total_consumed).first()[0]},
        )

    def _taken(self) -> int:
        return self._table.notes().get("taken", 0)

    def _waiting(self) -> int | None:
        if not isinstance(self.topic, FolderTopic):
            return None
        new_files = (
            set(map(unquote, self.topic.read().inputFiles())) - self._counted_files
        )
        self._received += self.topic.message_count(new_files)
        self._counted_files |= new_files
        return self._received - self._taken()
