"""Measure capture-to-publish latency and identify lines that never reach the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import DateType, LongType, StringType

from tallymart.functions.clock import epoch_millis
from tallymart.functions.nulls import all_not_null
from tallymart.operators.changes import INSERT, select_tables, unwrap_events
from tallymart.operators.messages import (
    decode_lines,
    filter_sales_messages,
    with_invoice_numbers,
)
from tallymart.operators.skew import repartition_if_needed
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import build_schema
from tallymart.sources.batch_table import BatchTable

_LINE_KEY = ("invoice_number", "product_code", "order_date")
_OBSERVATION_SCHEMA = build_schema(
    invoice_number=LongType(),
    product_code=StringType(),
    order_date=DateType(),
    captured_ms=LongType(),
    published_ms=LongType(),
)


def _get_earliest_timestamps(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_LINE_KEY).agg(
        F.min("captured_ms").alias("captured_ms"),
        F.min("published_ms").alias("published_ms"),
    )


def track_capture_latency(
    events: DataFrame, records: DataFrame, path: str, run: StreamRun
) -> DataFrame:
    """Match CDC inserts to their messages; ``published_ms`` is null until a message arrives.

    Either side can be arbitrarily late, so a stream-stream join would need unbounded state and
    would fan out on duplicates. Instead, the streams are unioned into one query with a single
    checkpoint, and only the earliest capture and publish timestamps are kept for each line.
    """
    inserts = with_invoice_numbers(
        unwrap_events(select_tables(events).filter(col("op") == INSERT))
    )
    captured = inserts.select(*_LINE_KEY, col("ts_ms").alias("captured_ms"))
    published = decode_lines(
        repartition_if_needed(filter_sales_messages(records), "msg_offset")
    ).select(*_LINE_KEY, epoch_millis(col("msg_timestamp")).alias("published_ms"))
    table = BatchTable(
        events.sparkSession, path, _OBSERVATION_SCHEMA, _get_earliest_timestamps
    )

    def append_observations(batch: DataFrame, batch_id: int) -> None:
        table.append(
            _get_earliest_timestamps(batch.filter(all_not_null(*_LINE_KEY))), batch_id
        )

    run.each_batch(
        captured.unionByName(published, allowMissingColumns=True), append_observations
    )
    lines = table.read().filter(isnotnull("captured_ms"))
    return lines.withColumn("latency_ms", col("published_ms") - col("captured_ms"))
