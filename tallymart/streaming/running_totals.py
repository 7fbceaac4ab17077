"""Compute the star schema's four totals tables in a single stateful aggregation.

The staging stream stores its totals in tables. This variant uses Spark's state store and emits
each key's full total whenever it changes, for consumers that need a stream of updates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from tallymart.operators.keyed import sum_by_key
from tallymart.operators.star import (
    LINE_KEYS,
    STAGING_ROW_SCHEMA,
    TOTAL_COLUMNS,
    TOTALS_TABLES,
    TotalsTable,
)

TOTAL_KEYS = ("table_name", *LINE_KEYS)


def _build_contribution(table: TotalsTable) -> Column:
    """Build a struct of a line's contribution to ``table``, with other tables' columns null."""
    source_cols = dict(zip(table.columns, table.keys + table.summed, strict=True))
    columns = [
        (col(source_cols[name]) if name in source_cols else lit(None))
        .cast(STAGING_ROW_SCHEMA[name].dataType)
        .alias(name)
        for name in (*LINE_KEYS, *TOTAL_COLUMNS)
    ]
    return struct(lit(table.name).alias("table_name"), *columns)


def running_totals(lines: DataFrame) -> DataFrame:
    """Sum accepted lines into sales, invoice, logistics and inventory totals by ``TOTAL_KEYS``."""
    contributions = lines.select(
        inline(array(*map(_build_contribution, TOTALS_TABLES)))
    )
    return sum_by_key(contributions, TOTAL_KEYS)
