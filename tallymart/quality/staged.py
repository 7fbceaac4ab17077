"""Data quality checks on the staging tables, which are written separately and can diverge."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit
from pyspark.sql.types import LongType, StringType

from tallymart.operators.conform import find_null_violations
from tallymart.operators.keyed import sum_by_key
from tallymart.operators.star import (
    CUSTOMER,
    INVENTORY,
    INVOICES,
    LINE_KEYS,
    LOGISTICS,
    PRODUCTS,
    SALES,
    STAGING_ROW_SCHEMA,
    TIME,
    StarTable,
    union_tables,
)
from tallymart.schemas import MONEY_TOTAL, WEIGHT_TOTAL, build_schema
from tallymart.sources.staging import Staging, StagingExport

# Maps each foreign key column to (referenced table, referencing tables).
_FOREIGN_KEYS = {
    "invoice_number": (INVOICES, (SALES, LOGISTICS)),
    "crm": (CUSTOMER, (INVOICES, LOGISTICS)),
    "product_code": (PRODUCTS, (SALES, INVENTORY)),
    "order_date": (TIME, (SALES, INVOICES, INVENTORY)),
}
_VIOLATION_SCHEMA = build_schema(
    table_name=StringType(),
    **{key: STAGING_ROW_SCHEMA[key].dataType for key in LINE_KEYS},
    null_columns=StringType(),
)
_INVOICE_TOTALS_SCHEMA = build_schema(
    invoice_number=LongType(),
    sales_amount=MONEY_TOTAL,
    invoice_amount=MONEY_TOTAL,
    sales_weight=WEIGHT_TOTAL,
    logistics_weight=WEIGHT_TOTAL,
)


def find_staging_violations(
    staging: Staging | StagingExport, table_names: Mapping[StarTable, str]
) -> DataFrame:
    """Return rows that a warehouse load would exclude for violating NOT NULL constraints.

    ``table_names`` maps each table to check to its name in the result.
    """
    violations_by_table = {
        name: find_null_violations(staging.read(table), table.warehouse_schema)
        for table, name in table_names.items()
    }
    return union_tables(violations_by_table, _VIOLATION_SCHEMA)


def find_orphan_keys(
    staging: Staging | StagingExport, table_names: Mapping[StarTable, str]
) -> DataFrame:
    """Return foreign key values missing from their dimension, with counts of referencing rows.

    Each table is aggregated to one row per key value, then all keys are checked in one anti join.
    """
    tables = {table: staging.read(table) for table in {*table_names, PRODUCTS}}

    def select_keys(table: StarTable, column: str) -> DataFrame:
        non_null_df = tables[table].filter(isnotnull(column))
        return non_null_df.select(
            lit(column).alias("column_name"),
            col(column).cast("string").alias("missing_value"),
        )

    dimension_key_dfs = [
        select_keys(dim, column) for column, (dim, _) in _FOREIGN_KEYS.items()
    ]
    foreign_key_dfs = [
        select_keys(table, column).withColumn("table_name", lit(table_names[table]))
        for column, (_, referencing_tables) in _FOREIGN_KEYS.items()
        for table in referencing_tables
    ]
    group_keys = ["table_name", "column_name", "missing_value"]
    return (
        reduce(DataFrame.union, foreign_key_dfs)
        .groupBy(*group_keys)
        .agg(count("*").alias("row_count"))
        .join(
            reduce(DataFrame.union, dimension_key_dfs).distinct(),
            group_keys[1:],
            "left_anti",
        )
        .select(*group_keys, "row_count")
    )


def reconcile_totals(staging: Staging | StagingExport) -> DataFrame:
    """Return invoices whose amount or weight differs between sales, invoices and logistics."""
    renames = {
        SALES: {"total_amount": "sales_amount", "total_weight": "sales_weight"},
        INVOICES: {"total_amount": "invoice_amount"},
        LOGISTICS: {"total_weight": "logistics_weight"},
    }
    tables = {
        t.name: staging.read(t).withColumnsRenamed(mapping)
        for t, mapping in renames.items()
    }
    mismatch_flags = {
        "amount_differs": ~col("sales_amount").eqNullSafe(col("invoice_amount")),
        "weight_differs": ~col("sales_weight").eqNullSafe(col("logistics_weight")),
    }
    totals_df = sum_by_key(
        union_tables(tables, _INVOICE_TOTALS_SCHEMA), ["invoice_number"]
    )
    return totals_df.withColumns(mismatch_flags).filter(
        "amount_differs OR weight_differs"
    )
