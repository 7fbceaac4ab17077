"""A common interface for named tables that decouples jobs from the storage backend."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallymart.operators.conform import (
    KEY,
    conform_to_schema,
    enforce_schema,
    get_flagged_columns,
    create_empty_df,
    refusals,
)
from tallymart.runtime.folders import Folder, TemporaryFolder
from tallymart.runtime.scratch import materialize, create_temporary_folder
from tallymart.runtime.state import StateFile
from tallymart.sources.files import overwrite_files

# The metadata key for a column's SQL database type, and the TIME type that Spark lacks.
SQL_TYPE = "sql_type"
TIME_OF_DAY = "TIME(6)"
_SQL_TYPES = {"string": "TEXT", "double": "DOUBLE PRECISION", "int": "INTEGER"}

CommitCallback = Callable[[], None]


@dataclass(frozen=True)
class TableStore(ABC):
    """A namespace of tables. ``upserts`` declares that its tables enforce primary keys.

    An overwrite fails if it violates a NOT NULL constraint in the table's stored schema.
    """

    spark: SparkSession
    upserts: bool = field(default=False, kw_only=True)

    @abstractmethod
    def ensure_namespace(self) -> None:
        """Create the namespace if it does not exist."""

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table. Existing data is never dropped."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the full table with its stored schema."""

    @abstractmethod
    def append(self, name: str, rows: DataFrame) -> None:
        """Insert rows, or upsert them by primary key if the store supports it."""

    @abstractmethod
    def _set_aside(
        self, name: str, rows: DataFrame, temp_dir: TemporaryFolder
    ) -> CommitCallback:
        """Materialize rows without changing the table; return a callback that commits the overwrite."""

    def read_as(self, name: str, schema: StructType) -> DataFrame:
        """Read the full table, conformed to the ``schema`` it was created with."""
        return conform_to_schema(self.read(name), schema)

    def is_empty(self, name: str) -> bool:
        """Return whether the table is empty."""
        return self.read(name).isEmpty()

    def prepare(
        self, name: str, rows: DataFrame, temp_dir: TemporaryFolder
    ) -> CommitCallback:
        """Validate and stage an overwrite, and return a callback that commits it.

        The table's data is unchanged until the commit, even if this raises ``RequiredValueError``.
        """
        self.ensure(name, rows.schema.toNullable())
        with refusals(name):
            return self._set_aside(
                name, enforce_schema(rows, self.definition(name)), temp_dir
            )

    def overwrite(self, name: str, rows: DataFrame) -> None:
        """Replace all of the table's rows."""
        with create_temporary_folder(self.spark) as temp_dir:
            self.prepare(name, rows, temp_dir)()

    def definition(self, name: str) -> StructType:
        """Return the table's stored schema."""
        return self.read(name).schema

    def ensure(self, name: str, schema: StructType) -> bool:
        """Create the table if it does not exist. Return True if it was created."""
        is_missing = not self.exists(name)
        if is_missing:
            self.create(name, schema)
        return is_missing


@dataclass(frozen=True)
class FolderStore(TableStore):
    """A store with one directory per table, holding its schema and blue/green Parquet directories.

    An overwrite writes to the inactive directory, then marks it live in the state file. A failed
    write leaves the table unchanged, and in-flight reads stay valid until the second overwrite.
    """

    path: str

    def _state(self, name: str) -> StateFile:
        return StateFile(Folder(self.spark, self.path) / name)

    def _stored(self, name: str) -> dict:
        state = self._state(name).read()
        if state is None:
            raise FileNotFoundError(f"{self.path} has no table {name}")
        return state

    def live_path(self, name: str) -> str | None:
        """Return the table's live Parquet directory for external tools, or None if it has none."""
        live_dir = self._stored(name)["live"]
        return live_dir and f"{self.path}/{name}/{live_dir}"

    def ensure_namespace(self) -> None:
        Folder(self.spark, self.path).create()

    def exists(self, name: str) -> bool:
        return self._state(name).read() is not None

    def create(self, name: str, schema: StructType) -> None:
        if not self.exists(name):
            self._state(name).write({"schema": schema.jsonValue(), "live": None})

    def definition(self, name: str) -> StructType:
        return StructType.fromJson(self._stored(name)["schema"])

    def read(self, name: str) -> DataFrame:
        schema = self.definition(name)
        path = self.live_path(name)
        return (
            self.spark.read.schema(schema).parquet(path)
            if path
            else create_empty_df(self.spark, schema)
        )

    def append(self, name: str, rows: DataFrame) -> None:
        if self.exists(name) and (path := self.live_path(name)):
            with refusals(name):
                enforce_schema(rows, self.definition(name)).write.mode(
                    "append"
                ).parquet(path)
        else:
            self.overwrite(name, rows)

    def _set_aside(
        self, name: str, rows: DataFrame, temp_dir: TemporaryFolder
    ) -> CommitCallback:
        state = self._stored(name)
        inactive_dir = "green" if state["live"] == "blue" else "blue"
        overwrite_files(rows, f"{self.path}/{name}/{inactive_dir}")
        return partial(self._state(name).write, state | {"live": inactive_dir})


@dataclass(frozen=True)
class CatalogStore(TableStore):
    """A namespace in any Spark catalog: the session catalog, Iceberg, Delta, JDBC or Cassandra.

    Key columns are declared as partition columns, which is how the Cassandra catalog defines a
    primary key. ``properties`` configure the namespace; ``options`` are passed to every write.
    """

    namespace: str
    provider: str = "parquet"
    properties: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _qualified(self, name: str) -> str:
        return f"{self.namespace}.`{name}`"

    def ensure_namespace(self) -> None:
        properties_sql = ", ".join(
            f"{key!r} = {str(value)!r}" for key, value in self.properties.items()
        )
        clause = f" WITH PROPERTIES ({properties_sql})" if properties_sql else ""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}{clause}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def create(self, name: str, schema: StructType) -> None:
        if keys := get_flagged_columns(schema, KEY):
            writer = create_empty_df(self.spark, schema).write
            writer.saveAsTable(self._qualified(name), self.provider, "ignore", keys)
        else:
            # Unlike saveAsTable, createTable preserves NOT NULL constraints.
            self.spark.catalog.createTable(
                self._qualified(name), None, self.provider, schema
            )

    def read(self, name: str) -> DataFrame:
        # Streams write through their own session, so this session's file listing may be stale.
        self.spark.catalog.refreshTable(self._qualified(name))
        return self.spark.table(self._qualified(name))

    def _insert(self, name: str, rows: DataFrame, overwrite: bool) -> None:
        aligned_df = rows.select(*self.read(name).columns)
        aligned_df.write.options(**self.options).insertInto(
            self._qualified(name), overwrite
        )

    def append(self, name: str, rows: DataFrame) -> None:
        self._insert(name, rows, overwrite=False)

    def _set_aside(
        self, name: str, rows: DataFrame, temp_dir: TemporaryFolder
    ) -> CommitCallback:
        return partial(self._insert, name, materialize(rows, temp_dir), overwrite=True)


@dataclass(frozen=True)
class ConnectorStore(TableStore):
    """A Spark data source, such as ``bigquery``, configured by format name and options.

    The ``{table}`` placeholder in an option value is replaced with the table name.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _options(self, name: str) -> dict[str, str]:
        return {
            key: str(value).replace("{table}", name)
            for key, value in self.options.items()
        }

    def _writer(self, name: str, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format(self.format).options(**self._options(name))

    def ensure_namespace(self) -> None:
        """Do nothing. Connectors cannot create namespaces, so the database or dataset must exist."""

    def exists(self, name: str) -> bool:
        """Check whether the table exists by trying to read it.

        Connectors signal a missing table only through connector-specific errors. Unrelated
        failures resurface in ``create``, which also fails if the table already exists.
        """
        try:
            self.read(name)
        except (PySparkException, Py4JJavaError):
            return False
        return True

    def create(self, name: str, schema: StructType) -> None:
        empty_df = self.spark.createDataFrame([], schema).limit(0)
        self._writer(name, empty_df).mode("errorifexists").save()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format(self.format).options(**self._options(name)).load()

    def append(self, name: str, rows: DataFrame) -> None:
        self._writer(name, rows).mode("append").save()

    def _set_aside(
        self, name: str, rows: DataFrame, temp_dir: TemporaryFolder
    ) -> CommitCallback:
        # Some connectors recreate the table from the DataFrame schema, so preserve NOT NULL constraints.
        materialized_df = enforce_schema(materialize(rows, temp_dir), rows.schema)
        return self._writer(name, materialized_df).mode("overwrite").save


@dataclass(frozen=True)
class DatabaseStore(ConnectorStore):
    """A SQL database accessed through Spark's JDBC connector, using native column types.

    The connector does not support ``TIME``, so those columns are transferred as strings and the
    database converts them on read and write.
    """

    def _options(self, name: str) -> dict[str, str]:
        # Truncate on overwrite to keep the schema, and let PostgreSQL cast strings to other types.
        return {"truncate": "true", "stringtype": "unspecified"} | super()._options(
            name
        )

    def _query(self, name: str, query: str, **options: str) -> DataFrame:
        options = self._options(name) | options | {"dbtable": f"({query}) AS selected"}
        return self.spark.read.format(self.format).options(**options).load()

    def create(self, name: str, schema: StructType) -> None:
        column_defs = []
        for column in schema:
            type_name = column.dataType.simpleString()
            type_name = column.metadata.get(SQL_TYPE) or _SQL_TYPES.get(
                type_name, type_name.upper()
            )
            column_defs.append(
                f'"{column.name}" {type_name}{"" if column.nullable else " NOT NULL"}'
            )
        table = self._options(name)["dbtable"]
        statement = f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(column_defs)})"
        # The connector only runs custom statements when it initializes a session for a read.
        self._query(
            name, "SELECT 1 AS one", sessionInitStatement=statement, fetchsize="0"
        ).first()

    def read_as(self, name: str, schema: StructType) -> DataFrame:
        select_exprs = [
            (
                f'CAST("{column.name}" AS VARCHAR(15)) AS "{column.name}"'
                if column.metadata.get(SQL_TYPE) == TIME_OF_DAY
                else f'"{column.name}"'
            )
            for column in schema
        ]
        query = (
            f"SELECT {', '.join(select_exprs)} FROM {self._options(name)['dbtable']}"
        )
        return conform_to_schema(self._query(name, query), schema)

    def is_empty(self, name: str) -> bool:
        # The connector does not push down the limit, so use EXISTS to avoid fetching every row.
        query = f"SELECT 1 AS one WHERE EXISTS (SELECT 1 FROM {self._options(name)['dbtable']})"
        return self._query(name, query).isEmpty()
