"""Serialize invoice lines to and from JSON messages, for both batch and streaming DataFrames."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, to_json, unix_date

from tallymart.functions.clock import (
    calendar_parts,
    decode_order_date,
    decode_order_time,
    epoch,
    valid_time,
)
from tallymart.functions.labels import decode_invoice_number
from tallymart.functions.strict_json import parse_object
from tallymart.functions.text import utf8_text
from tallymart.operators.once import with_column_no_inline
from tallymart.schemas import LINE_SCHEMA, SALES_TOPIC, WIRE_LINE_SCHEMA

_CREATE_TIME_TYPE = 0


def filter_sales_messages(records: DataFrame, topic: str = SALES_TOPIC) -> DataFrame:
    """Filter records to the sales topic, matching the topic name exactly."""
    return records.filter(col("topic") == topic)


def decode_key_value(records: DataFrame) -> DataFrame:
    """Decode each record's bytes into ``key_text`` and ``value_text``; null if not valid UTF-8."""
    return records.withColumns(
        {
            "key_text": utf8_text(col("msg_key")),
            "value_text": utf8_text(col("msg_value")),
        }
    )


@cache
def _build_wire_line_expr() -> Column:
    """Build the JSON parsing expression, cached because it is large and used per micro-batch."""
    return parse_object(col("_text"), WIRE_LINE_SCHEMA, usual_fields=LINE_SCHEMA.names)


def parse_transactions(records: DataFrame) -> DataFrame:
    """Parse each record's value into the 15 wire-format fields and an ``is_object`` flag.

    No records are dropped. If the value is not a single JSON object, all fields are null.
    A missing, mistyped or oversized field is set to null without affecting the others.
    """
    decoded = records.withColumn("_text", utf8_text(col("msg_value")))
    parsed = with_column_no_inline(decoded, "_line", _build_wire_line_expr())
    return parsed.select(
        *records.columns, "_line.*", isnotnull("_line").alias("is_object")
    )


def with_invoice_numbers(lines: DataFrame) -> DataFrame:
    """Replace each line's invoice label with its numeric value."""
    return lines.withColumn(
        "invoice_number", decode_invoice_number(col("invoice_number"))
    )


def decode_lines(records: DataFrame) -> DataFrame:
    """Parse records into lines with an invoice number, date and validated time in microseconds."""
    return decode_wire_fields(parse_transactions(records))


def decode_wire_fields(lines: DataFrame) -> DataFrame:
    """Convert the invoice label to a number and epoch days to a date, and validate the time."""
    return with_invoice_numbers(lines).withColumns(
        {
            "order_date": decode_order_date(col("order_date")),
            "order_time": valid_time(col("order_time")),
        }
    )


def with_calendar(lines: DataFrame) -> DataFrame:
    """Format ``order_time`` as ``HH:mm:ss`` and add the order's day, week, month and year."""
    time_cols = {"order_time": decode_order_time(col("order_time"))}
    return lines.withColumns(time_cols | calendar_parts(col("order_date")))


def encode_lines(
    lines: DataFrame,
    topic: Column,
    offset: Column,
    sent_at: Column,
    *passthrough_cols: str
) -> DataFrame:
    """Serialize each line to a topic record with a null key and a flat JSON value (no envelope).

    Dates are encoded as epoch days and decimals keep full precision. No validation is applied.
    """
    epoch_days = unix_date("order_date").alias("order_date")
    fields = [
        epoch_days if name == "order_date" else name for name in LINE_SCHEMA.names
    ]
    value = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return lines.select(
        offset.alias("msg_offset"),
        lit(0).alias("msg_partition"),
        topic.alias("topic"),
        sent_at.alias("msg_timestamp"),
        lit(_CREATE_TIME_TYPE).alias("timestamp_type"),
        lit(None).cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        *passthrough_cols,
    )


def encode_change_records(
    transaction_log: DataFrame, sent_at: Column | None = None
) -> DataFrame:
    """Encode the transaction log as sales records whose arrival order follows ``line_seq``.

    Records share one timestamp and use ``line_seq`` as their offset, so no sort is needed. The
    timestamp defaults to 1970-01-01 so that a replayed line never overwrites a live message
    under last-write-wins.
    """
    sent_at = epoch() if sent_at is None else sent_at
    return encode_lines(transaction_log, lit(SALES_TOPIC), col("line_seq"), sent_at)
