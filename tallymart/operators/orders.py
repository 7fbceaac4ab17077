"""Transform raw order lines into invoice lines with prices, invoice numbers and dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, zeroifnull

from tallymart.functions.amounts import sum_or_zero
from tallymart.functions.clock import utc_to_local, time_of_day
from tallymart.functions.labels import decode_invoice_number, format_invoice_number
from tallymart.operators.keyed import get_latest_entries
from tallymart.operators.ordered import ordered_scan, sum_before
from tallymart.operators.skew import SkewAwareLookup, join_lookup_tables
from tallymart.runtime.scratch import materialize
from tallymart.schemas import LINE_SCHEMA, LOCAL_ZONE, MONEY, WEIGHT

# Wide enough to increment the maximum bigint without overflow.
_NEXT_NUMBER_TYPE = "decimal(20,0)"


def enrich_order_lines(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join the latest customer and product catalog entries. Unmatched codes yield nulls."""
    return join_lookup_tables(
        lines,
        crm=get_latest_entries(customers, "crm"),
        product_code=get_latest_entries(products, "product_code"),
    )


def with_line_totals(lines: DataFrame) -> DataFrame:
    """Add ``total_price`` and ``total_weight``; each is null on null input or overflow."""
    return lines.withColumns(
        {
            "total_price": (col("quantity") * col("price")).try_cast(MONEY),
            "total_weight": (col("quantity") * col("weight")).try_cast(WEIGHT),
        }
    )


def with_local_order_datetime(
    lines: DataFrame, timestamp_col: str = "ordered_at", timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Derive the local ``order_date`` and ``order_time`` (microseconds) from a UTC timestamp."""
    local_ts = utc_to_local(col(timestamp_col), timezone)
    return lines.withColumns(
        {"order_date": local_ts.cast("date"), "order_time": time_of_day(local_ts)}
    )


def max_invoice_number() -> Column:
    """Return an aggregate for the highest numeric invoice number, or 0 if there is none.

    Numbering resumes from this value. Using the invoice count would reuse numbers after a gap.
    """
    return zeroifnull(F.max(decode_invoice_number(col("invoice_number"))))


def generate_invoice_labels(lines: DataFrame, last_number: int) -> DataFrame:
    """Generate sequential invoice labels after ``last_number``, by ascending ``order_key``."""
    order_keys = materialize(lines.select("order_key").distinct())
    ranked = ordered_scan(order_keys, [], ["order_key"], earlier=sum_before(lit(1)))
    number = col("earlier").cast(_NEXT_NUMBER_TYPE) + lit(last_number) + 1
    return ranked.select(
        "order_key", format_invoice_number(number).alias("invoice_number")
    )


def assign_invoice_numbers(lines: DataFrame, last_number: int) -> DataFrame:
    """Assign each line its order's ``invoice_number``."""
    return join_lookup_tables(
        lines, order_key=generate_invoice_labels(lines, last_number)
    )


def build_invoice_lines(
    orders: DataFrame, customers: DataFrame, products: DataFrame, last_number: int
) -> DataFrame:
    """Build one transaction log line per order line, preserving duplicates."""
    priced = with_local_order_datetime(
        with_line_totals(enrich_order_lines(orders, customers, products))
    )
    labels = generate_invoice_labels(orders, last_number)
    return (
        SkewAwareLookup(orders, ["order_key"])
        .join(labels, rows=priced)
        .select(*LINE_SCHEMA.names)
    )


def count_invoices(transaction_log: DataFrame) -> DataFrame:
    """Return one row with distinct label and number counts, the max number and the next label."""
    labels = (
        transaction_log.select("invoice_number")
        .filter(isnotnull("invoice_number"))
        .distinct()
    )
    label_counts = labels.groupBy(
        decode_invoice_number(col("invoice_number")).alias("number")
    ).count()
    totals = label_counts.agg(
        sum_or_zero("count").alias("invoice_count"),
        count("number").alias("number_count"),
        zeroifnull(F.max("number")).alias("greatest_number"),
    )
    next_number = col("greatest_number").cast(_NEXT_NUMBER_TYPE) + 1
    return totals.withColumn("next_label", format_invoice_number(next_number))
