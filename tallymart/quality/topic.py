"""Data quality checks on the message topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    least,
    length,
    lit,
    reverse,
    struct,
    when,
)

from tallymart.functions.amounts import money_sum, sum_or_zero
from tallymart.functions.clock import utc_to_local, micros_between
from tallymart.functions.strict_json import object_shape
from tallymart.functions.text import utf8_text
from tallymart.operators.messages import with_invoice_numbers
from tallymart.operators.ordered import ordered_scan, previous
from tallymart.schemas import WIRE_LINE_SCHEMA

# Composite key used to match log lines to topic messages.
_LINE_IDENTITY = (
    "order_date",
    "invoice_number",
    "crm",
    "product_code",
    "quantity",
    "total_price",
)


def reconcile_with_log(log_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Count matched, missing and extra topic lines per order date, relative to the log.

    Both sources are counted in one aggregation, avoiding a many-to-many join on duplicate lines.
    """

    def tag_source(lines_df: DataFrame, from_log: bool) -> DataFrame:
        return lines_df.select(*_LINE_IDENTITY, lit(from_log).alias("from_log"))

    log_count = col("logged")
    topic_count = col("sent")
    matched_count = least(log_count, topic_count)
    return (
        tag_source(with_invoice_numbers(log_df), True)
        .union(tag_source(decoded_df, False))
        .groupBy(*_LINE_IDENTITY)
        .agg(
            count_if("from_log").alias("logged"),
            count_if(~col("from_log")).alias("sent"),
        )
        .groupBy("order_date")
        .agg(
            F.sum(log_count).alias("log_lines"),
            F.sum(topic_count).alias("topic_lines"),
            F.sum(matched_count).alias("matched_lines"),
            F.sum(log_count - matched_count).alias("missing_lines"),
            F.sum(topic_count - matched_count).alias("extra_lines"),
            money_sum((topic_count - log_count) * col("total_price")).alias(
                "amount_difference"
            ),
        )
    )


def compute_late_sales_restatement(accepted_df: DataFrame) -> DataFrame:
    """Compute on-time, late and restated sales per order date from accepted lines.

    A line is late if it arrived after the end of its order date in local time.
    """
    arrival_date = utc_to_local(col("msg_timestamp")).cast("date")
    days_late = datediff(arrival_date, "order_date")
    is_late = days_late > 0
    amount = col("total_price")
    return accepted_df.groupBy("order_date").agg(
        count("*").alias("line_count"),
        count_if(is_late).alias("late_count"),
        money_sum(when(~is_late, amount)).alias("closing_amount"),
        money_sum(when(is_late, amount)).alias("late_amount"),
        money_sum(amount).alias("restated_amount"),
        greatest(F.max(days_late), lit(0)).alias("max_days_late"),
    )


def _deduplicate_fields(shape: Column) -> Column:
    """Return a JSON shape's (name, type) pairs, keeping the last occurrence of each name."""
    names = reverse(shape["names"])
    types = reverse(shape["types"])
    fields = arrays_zip(names.alias("field_name"), types.alias("json_type"))
    return F.filter(
        fields, lambda field, i: array_position(names, field["field_name"]) == i + 1
    )


def detect_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Report observed top-level fields, their JSON types and whether the schema declares them.

    Messages are pre-aggregated by shape (their field names and types). Nearly all messages share
    a few shapes, so only the distinct shapes are exploded into fields.
    """
    shapes_df = messages_df.groupBy(
        object_shape(utf8_text(col("msg_value"))).alias("shape")
    ).agg(
        count("*").alias("messages"),
        F.min("msg_timestamp").alias("first_seen"),
        F.max("msg_timestamp").alias("last_seen"),
    )
    fields_df = shapes_df.select("*", inline(_deduplicate_fields(col("shape"))))
    is_declared = col("field_name").isin(WIRE_LINE_SCHEMA.names).alias("declared")
    return fields_df.groupBy("field_name", "json_type", is_declared).agg(
        F.sum("messages").alias("message_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def compute_partition_health(records_df: DataFrame) -> DataFrame:
    """Compute offset gaps, out-of-order timestamps, maximum idle time and volume per partition."""
    lagged_df = ordered_scan(
        records_df.withColumn("value_bytes", length("msg_value")),
        by=["topic", "msg_partition"],
        order_by=["msg_offset"],
        before=previous(struct("msg_offset", "msg_timestamp")),
    )
    missing_offsets = col("msg_offset") - col("before.msg_offset") - 1
    time_delta_us = micros_between(col("before.msg_timestamp"), col("msg_timestamp"))
    return lagged_df.groupBy("topic", "msg_partition").agg(
        count("*").alias("record_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        sum_or_zero(missing_offsets).alias("missing_offsets"),
        count_if(missing_offsets > 0).alias("gap_count"),
        count_if(time_delta_us < 0).alias("reversal_count"),
        greatest(F.max(time_delta_us), lit(0)).alias("longest_silence_us"),
        sum_or_zero("value_bytes").alias("value_bytes"),
    )
