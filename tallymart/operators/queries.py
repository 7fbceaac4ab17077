"""Queries that run individual pipeline steps against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallymart.functions import clock, labels
from tallymart.functions.nulls import all_not_null
from tallymart.operators import as_of, changes, conform, keyed, messages, orders, star
from tallymart.operators.skew import repartition_if_needed
from tallymart.schemas import ORDER_LINE_SCHEMA, WIRE_LINE_SCHEMA
from tallymart.sources.files import read_table
from tallymart.sources.topics import read_decoded_messages

_POSITION_COLUMNS = ("msg_partition", "msg_offset")


def _read_sales_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.filter_sales_messages(read_table(spark, data_dir, "topic_records"))


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.log_lines(read_table(spark, data_dir, "transaction_log"))


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich new order lines with their customer and product catalog entries."""
    return orders.enrich_order_lines(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "customer_catalog"),
        read_table(spark, data_dir, "product_catalog"),
    )


def assign_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign invoice labels to new order lines, continuing from the log's highest number."""
    transaction_log = read_table(spark, data_dir, "transaction_log")
    last_number = transaction_log.agg(orders.max_invoice_number()).first()[0]
    lines = orders.assign_invoice_numbers(
        read_table(spark, data_dir, "order_lines"), last_number
    )
    return lines.select(*ORDER_LINE_SCHEMA.names, "invoice_number")


def local_order_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the local date and time of day to each new order line."""
    return orders.with_local_order_datetime(read_table(spark, data_dir, "order_lines"))


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log line's total price and weight from its quantity and unit values."""
    transaction_log = read_table(spark, data_dir, "transaction_log")
    return orders.with_line_totals(
        transaction_log.select("line_seq", "quantity", "price", "weight")
    )


def price_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each new order line at the latest price charged as of its order time."""
    transaction_log = read_table(spark, data_dir, "transaction_log")
    return as_of.price_orders_as_of(
        read_table(spark, data_dir, "order_lines"), transaction_log
    )


def count_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction log's exact invoice count and the next available label."""
    return orders.count_invoices(read_table(spark, data_dir, "transaction_log"))


def format_invoice_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each staged invoice's number as its source system label."""
    label = labels.format_invoice_number(col("invoice_number")).alias("label")
    return read_table(spark, data_dir, "staged_invoices").select(
        *star.INVOICES.keys, label
    )


def decode_invoice_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log line's invoice label and parsed invoice number."""
    label = col("invoice_number")
    return read_table(spark, data_dir, "transaction_log").select(
        "line_seq",
        label.alias("label"),
        labels.decode_invoice_number(label).alias("invoice_number"),
    )


def cdc_select_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table's CDC events with their destination topic."""
    events = changes.select_tables(read_table(spark, data_dir, "change_events"))
    return events.select("topic", "op", "ts_ms", "source.lsn")


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the after image from each CDC event that has one."""
    return changes.unwrap_events(read_table(spark, data_dir, "change_events"))


def decode_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each sales message's key and value as text."""
    decoded = messages.decode_key_value(_read_sales_messages(spark, data_dir))
    return decoded.select(*_POSITION_COLUMNS, "key_text", "value_text")


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sales messages into wire-format fields: string labels, integer dates and times."""
    parsed = messages.parse_transactions(
        repartition_if_needed(_read_sales_messages(spark, data_dir), "msg_offset")
    )
    return parsed.select(*_POSITION_COLUMNS, "is_object", *WIRE_LINE_SCHEMA.names)


def decode_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each sales message into a typed line with calendar columns."""
    decoded = read_decoded_messages(spark, data_dir)
    return messages.with_calendar(
        decoded.select(*_POSITION_COLUMNS, *WIRE_LINE_SCHEMA.names)
    )


def decode_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales message's order date as epoch days and as a date."""
    epoch_days = col("order_date")
    return parse_transactions(spark, data_dir).select(
        *_POSITION_COLUMNS,
        epoch_days.alias("epoch_days"),
        clock.decode_order_date(epoch_days).alias("order_date")
    )


def decode_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log line's time of day in microseconds and as ``HH:mm:ss``."""
    micros = col("order_time")
    return read_table(spark, data_dir, "transaction_log").select(
        "line_seq",
        micros.alias("micros"),
        clock.decode_order_time(micros).alias("order_time"),
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day, ISO week, month and year from each log line's order date."""
    dates = read_table(spark, data_dir, "transaction_log").select(
        "line_seq", "order_date"
    )
    return dates.withColumns(clock.calendar_parts(col("order_date")))


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transaction log's amount and weight by invoice, product and day."""
    return star.SALES.of(_read_log_lines(spark, data_dir))


def invoice_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transaction log's amount by invoice, day and customer."""
    return star.INVOICES.of(_read_log_lines(spark, data_dir))


def logistics_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transaction log's weight by invoice, customer and location."""
    return star.LOGISTICS.of(_read_log_lines(spark, data_dir))


def inventory_track_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transaction log's units sold by product and day."""
    return star.INVENTORY.of(_read_log_lines(spark, data_dir))


def time_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one calendar row per order date in the log, with the time of its latest line."""
    return star.TIME.of(_read_log_lines(spark, data_dir))


def customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from each customer's latest log line."""
    return star.CUSTOMER.of(_read_log_lines(spark, data_dir))


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each product's latest log line."""
    return star.PRODUCTS.of(_read_log_lines(spark, data_dir))


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest purchase and the line count for each customer and product."""
    keys = ["crm", "product_code"]
    lines = read_table(spark, data_dir, "transaction_log").filter(all_not_null(*keys))
    purchases = lines.select(
        *keys, "line_seq", "invoice_number", "order_date", "quantity", "price"
    )
    return keyed.latest_by_key(purchases, keys, ["line_seq"], write_count=count("*"))


def invoice_payment_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert staged invoices to the warehouse schema, adding empty payment columns."""
    return star.INVOICES.for_warehouse(read_table(spark, data_dir, "staged_invoices"))


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform staged sales to the warehouse schema, dropping rows that lack required values."""
    sales = star.SALES.for_warehouse(read_table(spark, data_dir, "staged_sales"))
    return conform.filter_valid_rows(sales, star.SALES.warehouse_schema)
