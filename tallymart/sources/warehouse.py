"""The warehouse layer: the star schema tables that analysts query."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.star import STAR_TABLES, StarTable
from tallymart.runtime.concurrency import run_concurrently
from tallymart.sources.stores import FolderStore, TableStore


@dataclass(frozen=True)
class Warehouse:
    """The seven warehouse tables, backed by any ``TableStore``."""

    store: TableStore

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Return a warehouse backed by the directory at ``path``."""
        return cls(FolderStore(spark, path))

    def ensure(self) -> set[str]:
        """Create missing tables as empty and return their names. Existing tables are left unchanged."""
        self.store.ensure_namespace()
        tasks = [
            partial(self.store.ensure, t.warehouse_name, t.warehouse_schema)
            for t in STAR_TABLES
        ]
        created_flags = run_concurrently(self.store.spark, tasks)
        return {
            table.warehouse_name
            for table, is_new in zip(STAR_TABLES, created_flags, strict=True)
            if is_new
        }

    def overwrite(self, table: StarTable, df: DataFrame) -> None:
        """Overwrite a table. Existing rows are preserved if ``RequiredValueError`` is raised."""
        self.store.ensure(table.warehouse_name, table.warehouse_schema)
        self.store.overwrite(table.warehouse_name, df)

    def read(self, table: StarTable) -> DataFrame:
        """Read a warehouse table with its stored schema."""
        return self.store.read(table.warehouse_name)

    def read_all(self) -> dict[str, DataFrame]:
        """Return all tables, keyed by warehouse table name."""
        dfs = run_concurrently(
            self.store.spark, [partial(self.read, table) for table in STAR_TABLES]
        )
        return {
            table.warehouse_name: df for table, df in zip(STAR_TABLES, dfs, strict=True)
        }
