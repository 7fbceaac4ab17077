"""Evaluate an expensive expression only once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression won't be inlined into downstream filters.

    The optimizer inlines a regular column's expression into every filter that references it,
    which could, for example, parse a message once per key. Generator output is not inlined.
    """
    return df.withColumn(name, explode(array(expr)))
