"""Approximate distinct counts and quantiles using fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from tallymart.functions.amounts import sum_or_zero
from tallymart.functions.clock import month_start
from tallymart.functions.nulls import all_not_null
from tallymart.operators.conform import append_null_row
from tallymart.operators.messages import with_invoice_numbers
from tallymart.operators.skew import lookup_join
from tallymart.runtime.scratch import materialize
from tallymart.sources.files import overwrite_and_read

# 2^14 HyperLogLog registers: about 8 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

INVOICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the invoice count divided by this value.
QUANTILE_ACCURACY = 1_000


def _distinct_sketch(column: str) -> Column:
    # Hash first because the sketch skips empty strings, which count as values here.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)


def write_buyer_summaries(log_df: DataFrame, path: str) -> DataFrame:
    """Overwrite and return the customer and invoice HLL sketches per location and month."""
    sketches_df = (
        log_df.filter(all_not_null("location", "order_date"))
        .groupBy("location", month_start(col("order_date")).alias("month_start"))
        .agg(
            count("*").alias("line_count"),
            _distinct_sketch("crm").alias("customers"),
            _distinct_sketch("invoice_number").alias("invoices"),
        )
    )
    return overwrite_and_read(sketches_df, path)


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers and invoices over a cube of location and month."""
    is_grand_total = (grouping("location") == 1) & (grouping("month_start") == 1)
    return (
        append_null_row(sketches_df)
        .cube("location", "month_start")
        .agg(
            sum_or_zero("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
            hll_sketch_estimate(hll_union_agg("invoices")).alias("invoice_estimate"),
        )
        .filter((col("line_count") > 0) | is_grand_total)
    )


def estimate_invoice_quantiles(log_df: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of invoice value per month.

    The sketch operates on doubles, so each estimate is matched back to an invoice in that month
    and reported as that invoice's exact value.
    """
    invoice_keys = ("invoice_number", "crm", "order_date")
    value = col("value")
    invoices_df = materialize(
        with_invoice_numbers(log_df)
        .filter(all_not_null(*invoice_keys, "total_price"))
        .groupBy(*invoice_keys)
        .agg(F.sum("total_price").alias("value"))
        .select(month_start(col("order_date")).alias("month_start"), value)
    )
    value_as_double = value.cast("double")
    probabilities = list(INVOICE_QUANTILES.values())
    estimates_df = invoices_df.groupBy("month_start").agg(
        percentile_approx(value_as_double, probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        )
    )
    quantile_cols = [
        F.min(when(value_as_double == col("estimates")[index], value)).alias(name)
        for index, name in enumerate(INVOICE_QUANTILES)
    ]
    return (
        lookup_join(invoices_df, materialize(estimates_df), ["month_start"])
        .groupBy("month_start")
        .agg(count("*").alias("invoice_count"), *quantile_cols)
    )
