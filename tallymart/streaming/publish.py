"""Publish lines to the sales topic and archive the topic's raw records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, IntegerType, LongType

from tallymart.functions.clock import from_epoch_micros, month_key
from tallymart.operators.changes import change_messages
from tallymart.operators.messages import encode_change_records, filter_sales_messages
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import (
    SALES_TOPIC,
    TOPIC_RECORD_SCHEMA,
    build_schema,
    get_column_types,
)
from tallymart.sources.log import TransactionLog
from tallymart.sources.topics import Topic

PUBLISHED_CHANGE_SCHEMA = build_schema(
    **get_column_types(TOPIC_RECORD_SCHEMA), lsn=LongType()
)
ARCHIVED_RECORD_SCHEMA = build_schema(
    **get_column_types(TOPIC_RECORD_SCHEMA),
    arrival_date=DateType(),
    arrival_month=IntegerType()
)


def publish_changes(events: DataFrame, topic: Topic, run: StreamRun) -> None:
    """Publish each inserted or updated sales line in a change feed as a flat JSON message."""
    topic.publish_with_new_offsets(change_messages(events), run)


def publish_log(
    log: TransactionLog, topic: Topic, run: StreamRun, after_seq: int | None = None
) -> None:
    """Publish log lines not sent by a previous run, optionally only those after ``after_seq``.

    Each record uses its log time as the timestamp and its log position as the offset, so
    arrival order follows ``line_seq`` regardless of how the log files are batched.
    """
    lines = (
        log.stream()
        if after_seq is None
        else log.stream().filter(col("line_seq") > after_seq)
    )
    topic.publish(
        encode_change_records(lines, from_epoch_micros(col("logged_micros"))), run
    )


def archive_topic(
    records: DataFrame, path: str, run: StreamRun, topic_name: str = SALES_TOPIC
) -> DataFrame:
    """Archive the sales topic's raw records, partitioned by UTC arrival month.

    The archive preserves the topic's schema, so any job can consume it as a ``FolderTopic``
    after the broker's retention has expired. Returns the full archive.
    """
    arrival_date = col("msg_timestamp").cast("date")
    with_dates = filter_sales_messages(records, topic_name).withColumns(
        {"arrival_date": arrival_date, "arrival_month": month_key(arrival_date)}
    )
    run.into_folder(with_dates, path, partition_by=["arrival_month"])
    return records.sparkSession.read.schema(ARCHIVED_RECORD_SCHEMA).parquet(path)
