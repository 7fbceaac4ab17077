"""Delivery reports: shipment counts and weights by location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit, when

from tallymart.functions.amounts import weight_sum
from tallymart.functions.nulls import all_not_null
from tallymart.operators.messages import with_invoice_numbers
from tallymart.operators.ordered import group_sum, ordered_scan, sum_before
from tallymart.runtime.scratch import materialize

_ROUTE_KEY = ("location", "order_date")
_SHIPMENT_KEY = (*_ROUTE_KEY, "invoice_number", "crm")


def compute_daily_load(log_df: DataFrame) -> DataFrame:
    """Compute shipment counts and total, maximum and median weight per location and day.

    Only shipments with positive weight are included. The exact median is computed by rank
    because Spark's built-in median buffers each group's values in memory.
    """
    shipments_df = (
        with_invoice_numbers(log_df)
        .filter(all_not_null(*_SHIPMENT_KEY))
        .groupBy(*_SHIPMENT_KEY)
        .agg(weight_sum("total_weight").alias("weight"))
        .filter(col("weight") > 0)
    )
    ranked_df = ordered_scan(
        materialize(shipments_df),
        by=_ROUTE_KEY,
        order_by=["weight", "invoice_number", "crm"],
        lighter=sum_before(lit(1)),
        shipments=group_sum(lit(1)),
    )
    heavier_count = col("shipments") - col("lighter") - 1
    is_median_row = F.abs(heavier_count - col("lighter")) <= 1
    return ranked_df.groupBy(*_ROUTE_KEY).agg(
        count("*").alias("shipment_count"),
        count_distinct("crm").alias("customer_count"),
        weight_sum("weight").alias("total_weight"),
        F.max("weight").alias("max_weight"),
        avg(when(is_median_row, col("weight"))).cast("double").alias("median_weight"),
    )
