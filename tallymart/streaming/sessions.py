"""Sessionize orders placed close together so that they can ship together.

A late line can merge two sessions at any time, so sessions are not stored directly. Instead,
time is bucketed into slots the length of the session gap, and the stream stores partial
aggregates (fragments) per customer, slot and invoice. Lines in the same slot always share a
session, so sessions are built by merging slots. This bounds the number of rows to sort per day,
even for the busiest customer.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lit, when
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tallymart.functions.amounts import money_sum, weight_sum
from tallymart.functions.clock import (
    epoch_micros,
    micros_between,
    order_timestamp,
    floor_div,
)
from tallymart.operators.skew import lookup_join
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import MONEY_TOTAL, WEIGHT_TOTAL, build_schema
from tallymart.sources.batch_table import BatchTable
from tallymart.streaming.sales_lines import foreach_accepted_batch

SESSION_GAP = timedelta(minutes=30)

_FRAGMENT_SCHEMA = build_schema(
    crm=StringType(),
    slot=LongType(),
    invoice_number=LongType(),
    first_at=TimestampNTZType(),
    last_at=TimestampNTZType(),
    line_count=LongType(),
    total_amount=MONEY_TOTAL,
    total_weight=WEIGHT_TOTAL,
)


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    return fragments.groupBy("crm", "slot", "invoice_number").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("line_count").alias("line_count"),
        money_sum("total_amount").alias("total_amount"),
        weight_sum("total_weight").alias("total_weight"),
    )


def _build_fragments(lines: DataFrame, gap_micros: int) -> DataFrame:
    ordered_at = order_timestamp(col("order_date"), col("order_time"))
    # Exclude lines with a null order time or a date outside the timestamp range.
    line_fragments = lines.filter(ordered_at.isNotNull()).select(
        "crm",
        floor_div(epoch_micros(ordered_at), gap_micros).alias("slot"),
        "invoice_number",
        ordered_at.alias("first_at"),
        ordered_at.alias("last_at"),
        lit(1).alias("line_count"),
        col("total_price").alias("total_amount"),
        "total_weight",
    )
    return _merge_fragments(line_fragments)


def _build_sessions(fragments: DataFrame, gap_micros: int) -> DataFrame:
    customer_window = Window.partitionBy("crm").orderBy("slot")
    idle_micros = micros_between(lag("last_at").over(customer_window), col("first_at"))
    slots = (
        fragments.groupBy("crm", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn(
            "opening", when(idle_micros <= gap_micros, None).otherwise(col("first_at"))
        )
        .select(
            "crm", "slot", F.max("opening").over(customer_window).alias("session_start")
        )
    )
    return (
        lookup_join(fragments, slots, ["crm", "slot"])
        .groupBy("crm", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("line_count").alias("line_count"),
            count_distinct("invoice_number").alias("invoice_count"),
            money_sum("total_amount").alias("total_amount"),
            weight_sum("total_weight").alias("total_weight"),
        )
    )


def track_order_sessions(
    records: DataFrame, path: str, run: StreamRun, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Consume the topic and return all sessions. Inactivity longer than ``gap`` starts a new one.

    The gap determines the stored slot boundaries, so it must not change for a given ``path``.
    """
    gap_micros = gap // timedelta(microseconds=1)
    table = BatchTable(records.sparkSession, path, _FRAGMENT_SCHEMA, _merge_fragments)
    foreach_accepted_batch(
        records,
        run,
        lambda lines, batch_id: table.append(
            _build_fragments(lines, gap_micros), batch_id
        ),
    )
    return _build_sessions(table.read(), gap_micros)
