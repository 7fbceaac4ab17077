"""Upsert a batch of log lines into existing daily product totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, lit, when
from pyspark.sql.types import StringType

from tallymart.functions.nulls import all_not_null
from tallymart.operators.star import INVENTORY
from tallymart.schemas import build_schema, get_column_types
from tallymart.sources.batch_table import BatchTable, delivery_series

_MERGED_TOTAL_SCHEMA = build_schema(
    **get_column_types(INVENTORY.staging_schema), merge_action=StringType()
)


class InventoryTotals:
    """Units sold per product and day; ``merge_action`` records the last merge's effect on a row."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, _MERGED_TOTAL_SCHEMA)

    def ensure(self, totals: DataFrame) -> bool:
        """Create the table from ``totals`` if it does not exist. Return True if it was created."""
        return self._table.ensure(totals.withColumn("merge_action", lit("kept")))

    def merge(self, lines: DataFrame) -> None:
        """Upsert log lines, adding their quantities to existing keys and inserting new keys.

        Merging the same batch again is a no-op. A new batch must start after the last merged
        ``line_seq`` to avoid double counting. The previous table version stays readable until
        the new one is complete.
        """
        keys = INVENTORY.keys
        series = delivery_series(lines.select("line_seq", *keys, "quantity"))
        if self._table.holds(0, series):
            return
        min_seq, max_seq = lines.agg(F.min("line_seq"), F.max("line_seq")).first()
        high_watermark = self._table.notes().get("last_position")
        if None not in (min_seq, high_watermark) and min_seq <= high_watermark:
            raise ValueError(
                f"lines up to line_seq {high_watermark} are merged; these start at {min_seq}"
            )
        metadata = {} if max_seq is None else {"last_position": max_seq}
        existing = self.read().select(
            *keys, "total_quantity", lit(False).alias("in_batch")
        )
        incoming = lines.filter(all_not_null(*keys)).select(
            *keys, "quantity", lit(True)
        )
        action = (
            when(bool_and("in_batch"), "inserted")
            .when(bool_or("in_batch"), "updated")
            .otherwise("kept")
        )
        merged = (
            existing.union(incoming)
            .groupBy(*keys)
            .agg(
                F.sum("total_quantity").alias("total_quantity"),
                action.alias("merge_action"),
            )
        )
        self._table.replace(merged, 0, series, lambda _: metadata)

    def read(self) -> DataFrame:
        """Return the totals as of the last completed merge."""
        return self._table.read()
