"""The staging layer: seven keyed tables between the stream and the warehouse."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.keyed import get_latest_entries
from tallymart.operators.star import (
    CUSTOMER,
    INVENTORY,
    INVOICES,
    LOGISTICS,
    PRODUCTS,
    SALES,
    STAR_TABLES,
    TIME,
    StarTable,
    mark_as_oldest,
)
from tallymart.runtime.concurrency import run_concurrently
from tallymart.sources.batch_table import STREAM_SERIES, BatchTable
from tallymart.sources.files import read_table
from tallymart.sources.stores import FolderStore, TableStore
from tallymart.sources.upsert_table import UpsertTable

# Export name of each staging table. Products are exported as the product catalog.
EXPORT_NAMES = {
    SALES: "staged_sales",
    TIME: "staged_time",
    CUSTOMER: "staged_customers",
    INVOICES: "staged_invoices",
    LOGISTICS: "staged_logistics",
    INVENTORY: "staged_inventory",
}


@dataclass(frozen=True)
class StagingExport:
    """Read-only staging tables exported to a data directory by a legacy system."""

    spark: SparkSession
    data_dir: str

    def read(self, table: StarTable) -> DataFrame:
        """Read the exported table, with one row per key."""
        if table is PRODUCTS:
            catalog_df = read_table(self.spark, self.data_dir, "product_catalog")
            return get_latest_entries(
                catalog_df.select("entry_no", *table.columns), "product_code"
            )
        return read_table(self.spark, self.data_dir, EXPORT_NAMES[table]).select(
            *table.columns
        )

    def merges_on_read(self, table: StarTable) -> bool:
        """Return False, since an export has no batches to merge."""
        return False


@dataclass(frozen=True)
class Staging:
    """Staging tables backed by a directory or by a store that upserts by primary key."""

    store: TableStore
    tables: Sequence[StarTable] = STAR_TABLES

    def __post_init__(self):
        if not (self.store.upserts or isinstance(self.store, FolderStore)):
            raise ValueError(
                "staging needs a folder, or a store that is declared to upsert"
            )

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, tables: Sequence[StarTable] = STAR_TABLES
    ) -> "Staging":
        """Return a staging layer backed by the directory at ``path``."""
        return cls(FolderStore(spark, path), tables)

    def stored(self, table: StarTable) -> BatchTable | UpsertTable:
        """Return the storage implementation for a staging table."""
        if isinstance(self.store, FolderStore):
            path = f"{self.store.path}/{table.name}"
            return BatchTable(self.store.spark, path, table.staging_schema, table.merge)
        return UpsertTable(self.store, table.name, table.staging_schema, table.merge)

    def ensure(self, seed_export: StagingExport | None = None) -> set[str]:
        """Create the namespace and any missing tables, and return the names of the new tables.

        New tables are seeded from ``seed_export`` if given. Existing tables are left unchanged.
        """

        def ensure_table(table: StarTable) -> bool:
            return self.stored(table).ensure(
                mark_as_oldest(seed_export.read(table)) if seed_export else None
            )

        self.store.ensure_namespace()
        created_flags = self._for_each_table(ensure_table)
        return {
            table.name
            for table, is_new in zip(self.tables, created_flags, strict=True)
            if is_new
        }

    def read(self, table: StarTable) -> DataFrame:
        """Read the staging table, with one row per key."""
        return self.stored(table).read().select(*table.columns)

    def merges_on_read(self, table: StarTable) -> bool:
        """Return whether the table merges its batches on every read, which requires a shuffle."""
        return (
            isinstance(self.store, FolderStore) and self.stored(table).merges_on_read()
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Return all staging tables, keyed by name."""
        return {table.name: self.read(table) for table in self.tables}

    def add(
        self, lines_df: DataFrame, batch_id: int, series: str = STREAM_SERIES
    ) -> None:
        """Apply a batch of accepted invoice lines to every table exactly once."""
        self._for_each_table(
            lambda t: self.stored(t).append(t.summarise(lines_df), batch_id, series)
        )

    def replace(self, lines_df: DataFrame) -> None:
        """Rebuild every table using only the given accepted invoice lines."""
        self._for_each_table(
            lambda table: self.stored(table).replace(table.summarise(lines_df))
        )

    def compact(self) -> None:
        """Compact each table to one stored row per key. The stream can resume afterwards."""
        self._for_each_table(lambda table: self.stored(table).compact())

    def superseded(self) -> list[str]:
        """Return the directories made obsolete by compaction or a backfill."""
        return [
            path for table in self.tables for path in self.stored(table).superseded()
        ]

    def _for_each_table(self, action: Callable[[StarTable], object]) -> list:
        return run_concurrently(
            self.store.spark, [partial(action, table) for table in self.tables]
        )
