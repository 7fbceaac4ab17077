"""Conform DataFrames to a declared table schema.

Required columns are declared as non-nullable. Spark's file formats don't preserve nullability or
support keys, so both are also recorded in column metadata, which is stored with the data.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import DateType, StructField, StructType

from tallymart.functions.nulls import all_not_null
from tallymart.functions.text import null_column_names

KEY = "key"
REQUIRED = "required"

_NULL_ERROR_TEMPLATE = "null in the required column `{}`"


class RequiredValueError(ValueError):
    """Raised when a table write fails because the required ``column`` contains a null."""

    def __init__(self, table: str, column: str):
        super().__init__(f"{table} refuses a {_NULL_ERROR_TEMPLATE.format(column)}")
        self.column = column


def get_flagged_columns(schema: StructType, flag: str) -> list[str]:
    """Return the names of columns with the given metadata flag, ``KEY`` or ``REQUIRED``."""
    return [field.name for field in schema if field.metadata.get(flag)]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply the schema's columns, order, types and metadata. Raise if a column is missing."""
    missing = sorted(set(schema.names) - set(df.columns))
    if missing:
        raise ValueError(f"rows lack the declared columns {missing}")
    # Spark validates and casts the types, but drops the metadata of columns it leaves unchanged.
    columns = [col(f.name).alias(f.name, metadata=f.metadata) for f in schema]
    return df.to(schema.toNullable()).select(*columns)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform to a table's stored schema and fail the job on a null in a required column."""

    def enforce_not_null(field: StructField) -> Column:
        # The placeholder is never reached, but lets Spark infer the column as non-nullable.
        placeholder = lit(
            date(1970, 1, 1) if isinstance(field.dataType, DateType) else 0
        )
        null_error = raise_error(_NULL_ERROR_TEMPLATE.format(field.name)).cast(
            field.dataType
        )
        checked = coalesce(field.name, null_error, placeholder.cast(field.dataType))
        return checked.alias(field.name, metadata=field.metadata)

    required_cols = [
        f.name for f in schema if not f.nullable or f.metadata.get(REQUIRED)
    ]
    columns = [
        enforce_not_null(f) if f.name in required_cols else f.name for f in schema
    ]
    return conform_to_schema(df, schema).select(*columns)


@contextmanager
def refusals(table: str) -> Iterator[None]:
    """Re-raise not-null violations from ``enforce_schema`` as ``RequiredValueError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = re.search(
            r"USER_RAISED_EXCEPTION\] " + _NULL_ERROR_TEMPLATE.format("(.+?)"),
            str(error),
        )
        if match:
            raise RequiredValueError(table, match[1]) from error
        raise


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [
        lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema
    ]
    return spark.range(0).select(*columns).limit(0)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, since Spark's rollups omit the grand total on empty input."""
    return df.unionByName(df.sparkSession.range(1).select(), allowMissingColumns=True)


def filter_valid_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Return rows with no nulls in required columns."""
    return df.filter(all_not_null(*get_flagged_columns(schema, REQUIRED)))


def find_null_violations(df: DataFrame, schema: StructType) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in ``null_columns``."""
    required_cols = get_flagged_columns(schema, REQUIRED)
    return df.filter(~all_not_null(*required_cols)).withColumn(
        "null_columns", null_column_names(required_cols)
    )
