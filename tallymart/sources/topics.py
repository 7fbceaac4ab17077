"""Kafka-backed and file-backed message topics. Both produce ``TOPIC_RECORD_SCHEMA`` rows."""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallymart.functions.clock import as_utc, epoch_micros, from_epoch_micros
from tallymart.operators.messages import decode_lines, filter_sales_messages
from tallymart.operators.skew import repartition_if_needed
from tallymart.runtime.caching import cached
from tallymart.runtime.concurrency import run_concurrently
from tallymart.runtime.folders import Folder
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import (
    ARRIVAL_SCHEMA,
    SALES_TOPIC,
    SENT_AS,
    TOPIC_RECORD_SCHEMA,
    build_schema,
    get_column_types,
)
from tallymart.sources.batch_table import BatchTable, delivery_series
from tallymart.sources.files import read_table, stream_files

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}
_EXACT_TIMESTAMPS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class FolderTopic:
    """Topic records stored as Parquet. ``name`` is the topic that carries the sales messages.

    ``options`` are passed to Spark's file source.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    name: str = SALES_TOPIC

    def ensure(self) -> None:
        """Create the directory if it is missing, so consumers can start before any records arrive."""
        folder = Folder(self.spark, self.path)
        if not folder.exists():
            folder.create()

    def stream(self) -> DataFrame:
        """Stream all records, starting from the earliest."""
        return stream_files(
            self.spark,
            self.path,
            TOPIC_RECORD_SCHEMA,
            **_RECURSIVE_READ_OPTIONS | self.options,
        )

    def publish(self, records_df: DataFrame, run: StreamRun) -> None:
        """Publish a stream of records exactly once. Each directory supports only one publisher."""
        run.into_folder(records_df.withColumn("topic", lit(self.name)), self.path)

    def publish_with_new_offsets(self, records_df: DataFrame, run: StreamRun) -> None:
        """Publish records that may have duplicate offsets, assigning unique ones in the same order."""
        run.claim(Folder(self.spark, self.path))
        table = BatchTable(
            self.spark,
            self.path,
            build_schema(**get_column_types(records_df.schema)),
            followed=True,
        )

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_offset = table.notes().get("next_offset", 0)
            next_offset = coalesce(F.max("msg_offset") + 1, lit(start_offset)).alias(
                "next_offset"
            )
            offset = monotonically_increasing_id() + start_offset
            position_columns = {"topic": lit(self.name), "msg_offset": offset}
            # Sorting scans its input twice, so cache the batch to avoid encoding each message twice.
            with cached(batch_df):
                with_offsets_df = batch_df.orderBy(*ARRIVAL_SCHEMA.names).withColumns(
                    position_columns
                )
                table.append(
                    with_offsets_df,
                    batch_id,
                    note=lambda df: df.agg(next_offset).first().asDict(),
                )

        run.each_batch(records_df, append_batch)

    def read(self, schema: StructType = TOPIC_RECORD_SCHEMA) -> DataFrame:
        """Read the current records as a batch DataFrame."""
        return (
            self.spark.read.schema(schema)
            .options(**_RECURSIVE_READ_OPTIONS)
            .parquet(self.path)
        )

    def message_count(self, files: Collection[str]) -> int:
        """Count the sales messages in the given topic files."""
        records_df = self.spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(*files)
        return filter_sales_messages(records_df, self.name).count() if files else 0

    def replay(self, records_df: DataFrame, periods: int) -> Iterator[int]:
        """Replay stored records one period at a time, yielding after each so consumers can catch up.

        The time range is split into equal periods that together cover every record.
        Periods already written for the same input are skipped.
        """
        table = BatchTable(self.spark, self.path, TOPIC_RECORD_SCHEMA, followed=True)
        timestamp_micros = epoch_micros(col("msg_timestamp"))
        bounds_df = records_df.agg(
            zeroifnull(F.min(timestamp_micros)), zeroifnull(F.max(timestamp_micros))
        )
        get_series = partial(
            delivery_series, records_df.select("topic", *ARRIVAL_SCHEMA.names)
        )
        series, (min_micros, max_micros) = run_concurrently(
            self.spark, [get_series, bounds_df.first]
        )
        period_micros = (max_micros - min_micros) // periods + 1
        for period in range(periods):
            start = from_epoch_micros(lit(min_micros + period * period_micros))
            end = from_epoch_micros(lit(min_micros + (period + 1) * period_micros))
            period_df = records_df.filter(
                (col("msg_timestamp") >= start) & (col("msg_timestamp") < end)
            )
            table.append(repartition_if_needed(period_df, "msg_offset"), period, series)
            yield period


@dataclass(frozen=True)
class KafkaTopic:
    """The Kafka topic ``name``, accessed through Spark's Kafka connector or a compatible ``format``."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    format: str = "kafka"
    name: str = SALES_TOPIC

    def __post_init__(self):
        if {"subscribe", "subscribepattern", "assign"} & set(
            map(str.lower, self.options)
        ):
            raise ValueError("choose the topic by its name, not by a connector option")

    def ensure(self) -> None:
        """Do nothing. Topic creation is left to the broker."""

    def stream(self) -> DataFrame:
        """Stream all records, starting from the earliest retained offsets."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        options |= self._connection()
        return from_kafka(
            self.spark.readStream.format(self.format).options(**options).load()
        )

    def publish(self, records_df: DataFrame, run: StreamRun) -> None:
        """Publish a stream of records at least once. The Kafka sink may resend some after a failure."""
        writer = to_kafka(records_df.withColumn("topic", lit(self.name))).writeStream
        run.until_done(writer.format(self.format).options(**self._connection()))

    def publish_with_new_offsets(self, records_df: DataFrame, run: StreamRun) -> None:
        """Delegate to ``publish``, since the broker always assigns its own offsets."""
        self.publish(records_df, run)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records, adding ``SENT_AS`` if headers are included."""
    header_value = get(F.filter("headers", lambda header: header["key"] == SENT_AS), 0)[
        "value"
    ]
    original_position = from_json(
        header_value.cast("string"), ARRIVAL_SCHEMA, _EXACT_TIMESTAMPS
    ).alias(SENT_AS)
    return kafka_df.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        "topic",
        as_utc(col("timestamp")).alias("msg_timestamp"),
        col("timestampType").alias("timestamp_type"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        *([original_position] if "headers" in kafka_df.columns else []),
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Convert topic records to the schema expected by Spark's Kafka sink.

    Tasks write concurrently and the broker assigns offsets in arrival order, so each record
    stores its original position in a header.
    """
    original_position = to_json(struct(*ARRIVAL_SCHEMA.names), _EXACT_TIMESTAMPS).cast(
        "binary"
    )
    return records_df.select(
        "topic",
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        array(
            struct(lit(SENT_AS).alias("key"), original_position.alias("value"))
        ).alias("headers"),
    )


def read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales messages from ``topic_records`` in ``data_dir`` and decode their invoice lines."""
    messages_df = filter_sales_messages(read_table(spark, data_dir, "topic_records"))
    return decode_lines(repartition_if_needed(messages_df, "msg_offset"))
