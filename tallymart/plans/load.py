"""Warehouse load: validate all staging tables, then fully refresh every warehouse table."""

from contextlib import nullcontext
from functools import partial

from tallymart.operators.conform import filter_valid_rows, find_null_violations
from tallymart.operators.star import STAR_TABLES, StarTable
from tallymart.runtime.caching import cached_on_disk
from tallymart.runtime.concurrency import run_concurrently
from tallymart.runtime.scratch import create_temporary_folder
from tallymart.runtime.session import session_default
from tallymart.sources.files import overwrite_files, compact_partitions
from tallymart.sources.staging import Staging, StagingExport
from tallymart.sources.stores import CommitCallback
from tallymart.sources.warehouse import Warehouse

# Without this, Spark caches one partition per shuffle task and writes small tables as many files.
_COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def load_warehouse(
    staging: Staging | StagingExport, warehouse: Warehouse, rejects_path: str
) -> None:
    """Load the seven staging tables into the warehouse, rejecting rows with null required values.

    All seven are read, converted, validated and written before any is committed, so a missing
    column, an unreadable file or a failed write leaves the warehouse unchanged. A folder store
    needs no second write. Rejected rows go to one folder per table under ``rejects_path``.
    Staging is not modified, so an interrupted load can be completed by rerunning it.
    """
    spark = warehouse.store.spark
    warehouse.ensure()
    with create_temporary_folder(spark) as temp_dir, session_default(
        spark, _COALESCE_CACHED_SETTING, "true"
    ):

        def prepare_table(table: StarTable) -> CommitCallback:
            df = table.for_warehouse(staging.read(table))
            schema = table.warehouse_schema
            name = table.warehouse_name
            rejected = compact_partitions(find_null_violations(df, schema))
            # Cache so both outputs share one merge. A plain scan is cheaper to repeat than to cache.
            with cached_on_disk(df) if staging.merges_on_read(table) else nullcontext():
                overwrite_files(rejected, f"{rejects_path}/{name}")
                return warehouse.store.prepare(
                    name, filter_valid_rows(df, schema), temp_dir
                )

        run_concurrently(
            spark,
            run_concurrently(
                spark, [partial(prepare_table, table) for table in STAR_TABLES]
            ),
        )
