"""Entry points that run each end-to-end job on the tables in a data directory.

Each job stores its tables and checkpoints under ``home`` and returns its output as read back
from there. Rerunning with the same ``home`` resumes the job; omitting ``home`` starts a new run
in a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymart.operators import messages
from tallymart.operators.skew import lookup_join, repartition_if_needed
from tallymart.operators.star import (
    INVOICES,
    LINE_KEYS,
    SALES,
    STAGING_ROW_SCHEMA,
    WAREHOUSE_ROW_SCHEMA,
    union_tables,
)
from tallymart.plans import billing, capture, load
from tallymart.plans.clean_log import write_clean_log
from tallymart.plans.history import write_customer_history
from tallymart.plans.inventory import InventoryTotals
from tallymart.plans.mart import Mart, read_settings
from tallymart.runtime.scratch import create_scratch_folder
from tallymart.schemas import LINE_SCHEMA
from tallymart.sources.files import read_table, overwrite_and_read, table_path
from tallymart.sources.staging import StagingExport

# Spark config key for the path of the settings file used by ``external_store_run``.
CONFIG_FILE_SETTING = "spark.tallymart.settings"


def _read_catalogs(spark: SparkSession, data_dir: str) -> capture.Catalogs:
    return capture.Catalogs(
        customers=read_table(spark, data_dir, "customer_catalog"),
        products=read_table(spark, data_dir, "product_catalog"),
    )


def _run_pipeline(mart: Mart, data_dir: str) -> DataFrame:
    mart.log.ensure(read_table(mart.spark, data_dir, "transaction_log"))
    mart.run_hourly_chain(
        table_path(data_dir, "order_lines"), _read_catalogs(mart.spark, data_dir)
    )
    return mart.warehouse.read(INVOICES)


def capture_orders(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Capture new orders and return the lines appended to the transaction log."""
    log = Mart.at(spark, home or create_scratch_folder(spark)).log
    log.ensure(read_table(spark, data_dir, "transaction_log"))
    orders = read_table(spark, data_dir, "order_lines")
    return capture.capture_orders(orders, _read_catalogs(spark, data_dir), log)


def encode_change_records(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write the full log as topic records and return each message with its parsed fields."""
    log = repartition_if_needed(
        read_table(spark, data_dir, "transaction_log"), "line_seq"
    )
    records = messages.encode_change_records(log)
    written = overwrite_and_read(
        records, f"{home or create_scratch_folder(spark)}/replayed_log"
    )
    return messages.parse_transactions(written).select(
        col("msg_offset").alias("line_seq"),
        "topic",
        col("msg_value").cast("string").alias("message"),
        *LINE_SCHEMA.names,
    )


def backfill_star_schema(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Rebuild all seven staging tables from the log and return their union."""
    mart = Mart.at(spark, home or create_scratch_folder(spark))
    mart.backfill(read_table(spark, data_dir, "transaction_log"))
    return union_tables(mart.staging.read_all(), STAGING_ROW_SCHEMA)


def load_warehouse(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Load all seven warehouse tables from the staging export and return their union."""
    mart = Mart.at(spark, home or create_scratch_folder(spark))
    load.load_warehouse(
        StagingExport(spark, data_dir), mart.warehouse, mart.rejects_path("load")
    )
    return union_tables(mart.warehouse.read_all(), WAREHOUSE_ROW_SCHEMA)


def incremental_refresh(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Replay the topic in two periods, refreshing after each, and return the warehouse tables."""
    mart = Mart.at(spark, home or create_scratch_folder(spark))
    for _ in mart.topic.replay(read_table(spark, data_dir, "topic_records"), periods=2):
        mart.refresh()
    return union_tables(mart.warehouse.read_all(), WAREHOUSE_ROW_SCHEMA)


def repair_rejected_messages(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stage the topic, run the repair twice and return each reject's outcome and staged total."""
    topic = {"path": table_path(data_dir, "topic_records")}
    mart = Mart.at(spark, home or create_scratch_folder(spark), topic=topic)
    mart.stage()
    mart.repair()
    output_columns = [
        "msg_partition",
        "msg_offset",
        "outcome",
        *LINE_KEYS,
        "quantity",
        "total_price",
    ]
    staged = mart.staging.read(SALES).withColumnRenamed("total_amount", "staged_amount")
    return lookup_join(
        mart.repair().select(*output_columns), staged, SALES.keys
    ).select(*output_columns, "staged_amount")


def orders_to_warehouse(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Run the full pipeline on the log and new orders, and return the warehouse invoices."""
    return _run_pipeline(Mart.at(spark, home or create_scratch_folder(spark)), data_dir)


def external_store_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``orders_to_warehouse`` against the stores in the ``spark.tallymart.settings`` file.

    If that setting is unset, no external system is contacted: the source database and the
    warehouse fall back to folders accessed through the same connector interface.
    """
    settings_file = spark.conf.get(CONFIG_FILE_SETTING, None)
    if settings_file:
        return _run_pipeline(Mart.at(spark, **read_settings(settings_file)), data_dir)
    home = create_scratch_folder(spark)
    fallback_configs = {
        store: {"format": "parquet", "options": {"path": f"{home}/{store}/{{table}}"}}
        for store in ("database", "warehouse")
    }
    return _run_pipeline(Mart.at(spark, home, **fallback_configs), data_dir)


def merge_inventory_totals(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Upsert the log's quantities into the staged daily product totals and return the result."""
    totals = InventoryTotals(
        spark, f"{home or create_scratch_folder(spark)}/inventory_totals"
    )
    totals.ensure(read_table(spark, data_dir, "staged_inventory"))
    totals.merge(read_table(spark, data_dir, "transaction_log"))
    return totals.read()


def dedupe_log_lines(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write and return the log without the duplicates inserted by retries."""
    log = read_table(spark, data_dir, "transaction_log")
    return write_clean_log(log, f"{home or create_scratch_folder(spark)}/clean_log")


def customer_history(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write and return every version of each customer's name, credit limit and location."""
    log = read_table(spark, data_dir, "transaction_log")
    return write_customer_history(
        log, f"{home or create_scratch_folder(spark)}/customer_history"
    )


def export_invoice_documents(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Export all invoices with nested line items as JSON and read them back."""
    log = read_table(spark, data_dir, "transaction_log")
    return billing.export_invoice_documents(
        log, f"{home or create_scratch_folder(spark)}/invoices"
    )
