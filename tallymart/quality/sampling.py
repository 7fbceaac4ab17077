"""Deterministic sampling of invoices for manual audit, stratified by location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, row_number, sha2, substring, unhex

from tallymart.functions.amounts import money_sum
from tallymart.functions.nulls import all_not_null
from tallymart.operators.messages import with_invoice_numbers
from tallymart.runtime.scratch import materialize


def sample_invoices_for_audit(log_df: DataFrame, one_in_n: int = 50) -> DataFrame:
    """Sample 1 / ``one_in_n`` of each location's invoices, rounding up to at least one.

    Invoices with the lowest hash of number and customer are selected, so reruns return the same
    sample. Hashes are uniform, so their first two bytes split each location into even bins.
    Cumulative counts identify the bins that overlap the sample, and only those are sorted.
    """
    sample_hash = unhex(sha2(concat_ws("|", "invoice_number", "crm"), 256))
    invoices_df = materialize(
        with_invoice_numbers(log_df)
        .filter(all_not_null("location", "invoice_number", "crm"))
        .groupBy("location", "invoice_number", "crm")
        .agg(money_sum("total_price").alias("total_amount"))
        .withColumn("bin", substring(sample_hash, 1, 2))
    )
    location_window = Window.partitionBy("location")
    count = col("count")
    bins_df = (
        invoices_df.groupBy("location", "bin")
        .count()
        .select(
            "location",
            "bin",
            (F.sum(count).over(location_window.orderBy("bin")) - count).alias(
                "lower_draws"
            ),
            F.sum(count).over(location_window).alias("stratum_size"),
        )
    )
    within_quota = col("lower_draws") * one_in_n < col("stratum_size")
    index_in_bin = (
        row_number().over(Window.partitionBy("location", "bin").orderBy(sample_hash))
        - 1
    )
    return (
        invoices_df.join(bins_df.filter(within_quota), ["location", "bin"])
        .withColumn("lower_draws", col("lower_draws") + index_in_bin)
        .filter(within_quota)
        .select("location", "invoice_number", "crm", "total_amount", "stratum_size")
    )
