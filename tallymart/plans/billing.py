"""Export invoices with nested line items as JSON documents for billing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from tallymart.functions.clock import month_key
from tallymart.functions.nulls import all_not_null
from tallymart.operators.messages import with_invoice_numbers
from tallymart.schemas import MONEY_TOTAL
from tallymart.sources.files import overwrite_and_read

_INVOICE_KEY = ("invoice_number", "crm", "order_date")


def build_invoice_documents(log: DataFrame) -> DataFrame:
    """Return one row per invoice, with one ``lines`` entry per product, sorted by product code.

    Lines are aggregated by product before nesting, so document size scales with the number of
    distinct products rather than the number of lines.
    """
    product_totals = (
        with_invoice_numbers(log)
        .filter(all_not_null(*_INVOICE_KEY, "product_code"))
        .groupBy(*_INVOICE_KEY, "product_code")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("total_price").alias("amount"),
            F.max(struct("line_seq", "customer_name")).alias("last_line"),
        )
    )
    return product_totals.groupBy(*_INVOICE_KEY).agg(
        F.max("last_line")["customer_name"].alias("customer_name"),
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        sort_array(collect_list(struct("product_code", "quantity", "amount"))).alias(
            "lines"
        ),
    )


def export_invoice_documents(log: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with invoices as JSON Lines partitioned by month, and read them back."""
    documents = build_invoice_documents(log).withColumn(
        "order_month", month_key(col("order_date"))
    )
    return overwrite_and_read(documents, path, ["order_month"], "json").drop(
        "order_month"
    )
