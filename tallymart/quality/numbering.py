"""Data quality checks that invoice numbers are consecutive and unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    flatten,
    size,
)

from tallymart.functions.nulls import all_not_null
from tallymart.operators.messages import with_invoice_numbers
from tallymart.operators.ordered import ordered_scan, previous
from tallymart.runtime.scratch import materialize


def find_number_gaps(log_df: DataFrame) -> DataFrame:
    """Return one row per gap in the invoice number sequence, with its range and size."""
    number = col("invoice_number")
    numbers_df = materialize(
        with_invoice_numbers(log_df).select(number).distinct().dropna()
    )
    lagged_df = ordered_scan(
        numbers_df, [], ["invoice_number"], before=previous(number)
    )
    return lagged_df.select(
        (col("before") + 1).alias("gap_start"),
        (number - 1).alias("gap_end"),
        (number - col("before") - 1).alias("missing_count"),
    ).filter(col("missing_count") > 0)


def find_number_collisions(log_df: DataFrame) -> DataFrame:
    """Return invoice numbers used by multiple customers or on multiple dates.

    Pre-aggregating by number, customer and date avoids the row expansion that three distinct
    counts would cause. A number's raw labels differ only in prefix and padding, so the collected
    set stays small.
    """
    distinct_labels = array_distinct(flatten(collect_set("labels")))
    return (
        with_invoice_numbers(log_df.withColumn("label", col("invoice_number")))
        .filter(all_not_null("invoice_number", "crm", "order_date"))
        .groupBy("invoice_number", "crm", "order_date")
        .agg(count("*").alias("line_count"), collect_set("label").alias("labels"))
        .groupBy("invoice_number")
        .agg(
            count("*").alias("use_count"),
            count_distinct("crm").alias("customer_count"),
            size(distinct_labels).cast("bigint").alias("label_count"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.sum("line_count").alias("line_count"),
        )
        .filter(col("use_count") > 1)
    )
