"""Receivables and inventory queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.finance import receivables, stock
from tallymart.runtime.scratch import create_scratch_folder
from tallymart.sources.files import read_table
from tallymart.sources.stores import FolderStore

DEFAULT_AS_OF_DATE = date(2025, 1, 31)


def _read_log_and_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "transaction_log"), read_table(
        spark, data_dir, table_name
    )


def invoice_balances(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    as_of: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Build the invoice dimension with payments received, outstanding balances and aging."""
    store = FolderStore(spark, f"{home or create_scratch_folder(spark)}/receivables")
    return receivables.write_balances(
        *_read_log_and_table(spark, data_dir, "payments"), store, as_of
    )


def allocate_unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each customer's unmatched payments to their oldest open invoices."""
    return receivables.allocate_unmatched(
        *_read_log_and_table(spark, data_dir, "payments")
    )


def customer_statements(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF_DATE
) -> DataFrame:
    """Return monthly account statements for each customer."""
    return receivables.monthly_statements(
        *_read_log_and_table(spark, data_dir, "payments"), as_of
    )


def product_stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock on hand and days of cover per product for each day with a stock movement."""
    return stock.stock_on_hand(*_read_log_and_table(spark, data_dir, "stock_receipts"))


def product_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gross margin and closing stock value per product using FIFO costing."""
    return stock.gross_margin(*_read_log_and_table(spark, data_dir, "stock_receipts"))
