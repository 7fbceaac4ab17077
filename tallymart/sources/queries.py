"""Queries that create, load and scan each store using the tables in a data directory.

Each query runs in a new scratch directory unless ``work_dir`` is given, and returns results
read back from the store.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallymart.functions.clock import format_time_micros
from tallymart.operators.conform import RequiredValueError, filter_valid_rows
from tallymart.operators.keyed import latest_by_key
from tallymart.operators.star import (
    CUSTOMER,
    INVENTORY,
    PRODUCTS,
    SALES,
    STAGING_ROW_SCHEMA,
    STAR_TABLES,
    StarTable,
    get_accepted_log_lines,
    union_tables,
)
from tallymart.runtime.concurrency import run_concurrently
from tallymart.runtime.scratch import create_scratch_folder
from tallymart.schemas import LINE_SCHEMA
from tallymart.sources.describe import describe_staging, describe_warehouse
from tallymart.sources.files import read_table
from tallymart.sources.log import TransactionLog
from tallymart.sources.source_table import SourceTable
from tallymart.sources.staging import Staging, StagingExport
from tallymart.sources.stores import FolderStore
from tallymart.sources.warehouse import Warehouse


def _prepare_for_load(
    table: StarTable, staged_df: DataFrame
) -> tuple[StarTable, DataFrame]:
    return table, filter_valid_rows(
        table.for_warehouse(staged_df), table.warehouse_schema
    )


def ensure_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the transaction log from history twice; only the first call creates and seeds it."""
    history_df = read_table(spark, data_dir, "transaction_log")
    log = TransactionLog(spark, create_scratch_folder(spark))
    created = log.ensure(history_df)
    created_again = log.ensure(history_df)
    return log.read().agg(
        lit(created).alias("created"),
        lit(created_again).alias("created_again"),
        count("*").alias("row_count"),
        F.max("line_seq").alias("last_seq"),
    )


def append_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all existing invoice lines, including duplicates, to a new transaction log."""
    log = TransactionLog(spark, create_scratch_folder(spark))
    log.ensure()
    log.append(
        read_table(spark, data_dir, "transaction_log").select(*LINE_SCHEMA.names),
        batch_id=0,
    )
    return log.read().select(*LINE_SCHEMA.names)


def ensure_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing staging tables and describe the result.

    Starts with only the customer and inventory tables, and runs setup twice to exercise idempotency.
    """
    path = f"{create_scratch_folder(spark)}/staging"
    Staging.at(spark, path, [CUSTOMER, INVENTORY]).ensure(
        StagingExport(spark, data_dir)
    )
    staging = Staging.at(spark, path)
    created_tables = staging.ensure()
    staging.ensure()
    return describe_staging(staging, created_tables)


def scan_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exported staging tables and return the union of all seven."""
    staging = Staging.at(spark, create_scratch_folder(spark))
    staging.ensure(StagingExport(spark, data_dir))
    return union_tables(staging.read_all(), STAGING_ROW_SCHEMA)


def ensure_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing warehouse tables and describe the result.

    Starts with only the inventory table, and runs setup twice to exercise idempotency.
    """
    warehouse = Warehouse.at(spark, create_scratch_folder(spark))
    warehouse.overwrite(
        *_prepare_for_load(INVENTORY, StagingExport(spark, data_dir).read(INVENTORY))
    )
    created_tables = warehouse.ensure()
    warehouse.ensure()
    return describe_warehouse(warehouse, created_tables)


def overwrite_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged sales, then fully overwrite the table from the transaction log."""
    warehouse = Warehouse.at(spark, create_scratch_folder(spark))
    warehouse.overwrite(
        *_prepare_for_load(SALES, StagingExport(spark, data_dir).read(SALES))
    )
    accepted_df = get_accepted_log_lines(read_table(spark, data_dir, "transaction_log"))
    warehouse.overwrite(*_prepare_for_load(SALES, SALES.of(accepted_df)))
    return warehouse.read(SALES)


def enforce_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try loading each warehouse table with valid rows, then all staged rows, and report each outcome."""
    warehouse = Warehouse.at(spark, create_scratch_folder(spark))
    export = StagingExport(spark, data_dir)
    warehouse.ensure()

    def try_load(attempt: int, table: StarTable, df: DataFrame) -> DataFrame:
        rejected_column = None
        try:
            warehouse.overwrite(table, df)
        except RequiredValueError as error:
            rejected_column = error.column
        return df.agg(
            lit(table.warehouse_name).alias("table_name"),
            lit(attempt).alias("attempt"),
            count("*").alias("offered_rows"),
            lit(rejected_column is None).alias("accepted"),
            lit(rejected_column).cast("string").alias("refused_column"),
            lit(warehouse.read(table).count()).cast("bigint").alias("stored_rows"),
        )

    def run_load_attempts(table: StarTable) -> DataFrame:
        staged_df = export.read(table)
        if table is PRODUCTS:
            catalog_df = read_table(spark, data_dir, "product_catalog")
            staged_df = latest_by_key(catalog_df, table.keys, ["entry_no"])
        first_attempt_df = try_load(1, *_prepare_for_load(table, staged_df))
        return first_attempt_df.union(
            try_load(2, table, table.for_warehouse(staged_df))
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(run_load_attempts, t) for t in STAR_TABLES]),
    )


def exchange_source_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Round-trip the transaction log through a table with the source database's column types."""
    source_dir = f"{work_dir or create_scratch_folder(spark)}/source"
    table = SourceTable(FolderStore(spark, f"{source_dir}/database"))
    table.ensure()
    table.insert(
        read_table(spark, data_dir, "transaction_log"), f"{source_dir}/rejects"
    )
    return table.read().withColumn("time_of_day", format_time_micros(col("order_time")))
