"""Streaming sales aggregates by local order hour and delivery location."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from tallymart.functions.amounts import money_sum, sum_or_zero, weight_sum
from tallymart.functions.clock import MICROS_PER_HOUR, order_timestamp, floor_div
from tallymart.operators.keyed import sum_by_key
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import MONEY_TOTAL, WEIGHT_TOTAL, build_schema
from tallymart.sources.batch_table import BatchTable
from tallymart.streaming.sales_lines import foreach_accepted_batch

_KEYS = ("hour_start", "location")
_HOURLY_SALES_SCHEMA = build_schema(
    hour_start=TimestampNTZType(),
    location=StringType(),
    line_count=LongType(),
    total_quantity=LongType(),
    total_amount=MONEY_TOTAL,
    total_weight=WEIGHT_TOTAL,
)


def hourly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate accepted lines by hour and location.

    Lines with a null order time or a date outside the timestamp range are dropped.
    """
    hour_start_micros = floor_div(col("order_time"), MICROS_PER_HOUR) * MICROS_PER_HOUR
    return (
        lines.withColumn(
            "hour_start", order_timestamp(col("order_date"), hour_start_micros)
        )
        .filter(isnotnull("hour_start"))
        .groupBy(*_KEYS)
        .agg(
            count("*").alias("line_count"),
            sum_or_zero("quantity").alias("total_quantity"),
            money_sum("total_price").alias("total_amount"),
            weight_sum("total_weight").alias("total_weight"),
        )
    )


def maintain_hourly_sales(records: DataFrame, path: str, run: StreamRun) -> DataFrame:
    """Incrementally update and return the hourly totals. Late data is always accepted."""
    table = BatchTable(
        records.sparkSession,
        path,
        _HOURLY_SALES_SCHEMA,
        partial(sum_by_key, keys=_KEYS),
    )
    foreach_accepted_batch(
        records,
        run,
        lambda lines, batch_id: table.append(hourly_sales(lines), batch_id),
    )
    return table.read()
