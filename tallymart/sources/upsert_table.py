"""Exactly-once batch writes to a store that upserts by primary key, such as Cassandra."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallymart.operators.conform import KEY, conform_to_schema, get_flagged_columns
from tallymart.runtime.caching import cached
from tallymart.runtime.streams import ForeignStreamError, current_stream_id
from tallymart.sources.batch_table import STREAM_SERIES
from tallymart.sources.stores import TableStore

LAST_BATCH = "last_batch"
_BEFORE_ANY_BATCH = -1
_MAX_LISTED_KEYS = 1_000

_MARKER_SCHEMA = StructType(
    [
        StructField("mark", StringType(), metadata={KEY: True}),
        StructField("value", StringType()),
    ]
)


@dataclass(frozen=True)
class UpsertTable:
    """The ``BatchTable`` equivalent for a keyed store, which always stores one row per key.

    These stores lack multi-row transactions, so each row records the last batch ID applied to it.
    Retrying a complete or partial batch updates only the rows it has not yet been applied to. A
    small marker table tracks the owning stream and whether seeding has finished.
    """

    store: TableStore
    name: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]

    def ensure(self, seed_df: DataFrame | None = None) -> bool:
        """Create the table if it does not exist, seeding it from ``seed_df`` if given.

        Return True if the table was created or an interrupted seed was completed.
        """
        storage_schema = StructType([*self.schema, StructField(LAST_BATCH, LongType())])
        self.store.ensure(self._marks_name, _MARKER_SCHEMA)
        if seed_df is not None and not self.store.exists(self.name):
            self._mark("seeding")
        created = self.store.ensure(self.name, storage_schema)
        if seed_df is None or not _is_partially_seeded(self._marks()):
            return created
        self.replace(seed_df)
        self._mark("seeded")
        return True

    def stored_schema(self) -> StructType:
        """Return the schema reported by the store, excluding the batch ID column."""
        return self.store.read(self.name).drop(LAST_BATCH).schema

    def read(self) -> DataFrame:
        """Read the stored rows, conformed to the table schema."""
        return conform_to_schema(self.store.read(self.name), self.schema)

    def append(self, df: DataFrame, batch_id: int, series: str = STREAM_SERIES) -> None:
        """Upsert a batch containing one row per key, merging it with the existing rows."""
        if series != STREAM_SERIES:
            raise ValueError("a keyed store takes only the batches of its one stream")
        self._claim()
        keys = get_flagged_columns(self.schema, KEY)
        row_struct = struct(*self.schema.names).cast(self.schema)
        with cached(df.select(*keys, row_struct.alias("new"))) as batch_df:
            stored_df = self._stored_for(batch_df.select(*keys))
            stored_df = stored_df.select(*keys, LAST_BATCH, row_struct.alias("old"))
            joined_df = batch_df.join(stored_df, keys, "left")
            pending_df = joined_df.filter(
                coalesce(LAST_BATCH, lit(_BEFORE_ANY_BATCH)) < batch_id
            )
            versions_df = pending_df.select(inline(array_compact(array("old", "new"))))
            self.store.append(
                self.name, self._stamped(self.merge(versions_df), batch_id)
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.store.overwrite(self.name, self._stamped(df, _BEFORE_ANY_BATCH))

    def compact(self) -> None:
        """Do nothing. A keyed store has no accumulated batches to compact."""

    def superseded(self) -> list[str]:
        """Return an empty list, since a keyed store leaves no obsolete directories."""
        return []

    @property
    def _marks_name(self) -> str:
        return f"{self.name}_marks"

    def _marks(self) -> dict[str, str]:
        return dict(
            self.store.read(self._marks_name).select(*_MARKER_SCHEMA.names).collect()
        )

    def _mark(self, marker: str, value: str = "") -> None:
        marker_df = self.store.spark.range(1, numPartitions=1).select(
            lit(marker), lit(value)
        )
        self.store.append(self._marks_name, marker_df.toDF(*_MARKER_SCHEMA.names))

    def _claim(self) -> None:
        """Restrict the table to its first writer, since another would restart batch IDs at 0."""
        markers = self._marks()
        writer_id = current_stream_id(self.store.spark) or "by hand"
        if _is_partially_seeded(markers):
            raise RuntimeError(
                f"seeding {self.name} was interrupted; set it up again first"
            )
        if markers.get("writer", writer_id) != writer_id:
            raise ForeignStreamError(self.name)
        if "writer" not in markers:
            self._mark("writer", writer_id)

    def _stored_for(self, keys_df: DataFrame) -> DataFrame:
        """Look up stored rows by key, pushing down a filter on the leading key column only."""
        leading_key = col(keys_df.columns[0])
        key_values = keys_df.select(leading_key).distinct().take(_MAX_LISTED_KEYS + 1)
        if len(key_values) <= _MAX_LISTED_KEYS:
            predicate = leading_key.isin([value for (value,) in key_values])
        else:
            predicate = leading_key.between(
                *keys_df.agg(F.min(leading_key), F.max(leading_key)).first()
            )
        return (
            self.store.read(self.name).filter(predicate).join(keys_df, keys_df.columns)
        )

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return conform_to_schema(df, self.schema).withColumn(
            LAST_BATCH, lit(batch_id).cast("bigint")
        )


def _is_partially_seeded(markers: dict[str, str]) -> bool:
    return "seeding" in markers and "seeded" not in markers
