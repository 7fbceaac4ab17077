"""Staging and warehouse summaries, based on the stored tables rather than their definitions."""

from collections.abc import Set
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, lit, sequence

from tallymart.operators.conform import KEY, REQUIRED, get_flagged_columns
from tallymart.operators.star import (
    STAGING_ROW_SCHEMA,
    TOTAL_COLUMNS,
    WRITE_POSITION_SCHEMA,
    StarTable,
    union_tables,
)
from tallymart.runtime.concurrency import run_concurrently
from tallymart.sources.staging import Staging
from tallymart.sources.warehouse import Warehouse


def describe_staging(staging: Staging, created_tables: Set[str]) -> DataFrame:
    """Return one row per staging table with its created flag, row count, columns and key."""

    def describe_table(table: StarTable) -> DataFrame:
        schema = staging.stored(table).stored_schema()
        return staging.read(table).agg(
            lit(table.name).alias("table_name"),
            lit(table.name in created_tables).alias("created"),
            count("*").alias("row_count"),
            lit(
                ",".join(sorted(set(schema.names) - set(WRITE_POSITION_SCHEMA.names)))
            ).alias("column_names"),
            lit(",".join(sorted(get_flagged_columns(schema, KEY)))).alias("key_names"),
        )

    tasks = [partial(describe_table, table) for table in staging.tables]
    return reduce(DataFrame.union, run_concurrently(staging.store.spark, tasks))


def compute_staging_totals(staging: Staging) -> DataFrame:
    """Return each staging table's row count and grand totals, which compaction must preserve."""
    sum_exprs = [
        F.sum(name).cast(STAGING_ROW_SCHEMA[name].dataType).alias(name)
        for name in TOTAL_COLUMNS
    ]
    summary_dfs = [
        union_tables({name: df}, STAGING_ROW_SCHEMA).agg(
            lit(name).alias("table_name"), count("*").alias("row_count"), *sum_exprs
        )
        for name, df in staging.read_all().items()
    ]
    return reduce(DataFrame.union, summary_dfs)


def describe_warehouse(warehouse: Warehouse, created_tables: Set[str]) -> DataFrame:
    """Return one row per warehouse column with its ordinal, data type and required flag."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        column_metadata = arrays_zip(
            lit(df.columns).alias("column_name"),
            sequence(lit(1), lit(len(df.columns))).alias("ordinal"),
            lit([data_type for _, data_type in df.dtypes]).alias("data_type"),
        )
        row_count_df = df.agg(count("*").alias("row_count"))
        return row_count_df.select("*", inline(column_metadata)).select(
            lit(name).alias("table_name"),
            "column_name",
            "ordinal",
            "data_type",
            col("column_name")
            .isin(get_flagged_columns(df.schema, REQUIRED))
            .alias("required"),
            lit(name in created_tables).alias("created"),
            "row_count",
        )

    tables = warehouse.read_all()
    return reduce(
        DataFrame.union, [describe_table(name, df) for name, df in tables.items()]
    )
