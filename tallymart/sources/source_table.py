"""The source database's invoice line table, using its native column types."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, length
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from tallymart.functions.clock import format_time_micros, parse_time_text, valid_time
from tallymart.functions.labels import decode_invoice_number
from tallymart.functions.text import concat_matching_names
from tallymart.operators.conform import conform_to_schema
from tallymart.runtime.scratch import materialize, create_temporary_folder
from tallymart.schemas import LINE_SCHEMA, SALES_TABLE
from tallymart.sources.files import overwrite_files, compact_partitions
from tallymart.sources.stores import SQL_TYPE, TIME_OF_DAY, TableStore

MAX_TEXT = 255

_INVOICES_PER_READ = 1_000_000
_MAX_READS = 64


def _to_source_field(field: StructField) -> StructField:
    if field.name == "order_time":
        return StructField(field.name, StringType(), metadata={SQL_TYPE: TIME_OF_DAY})
    if isinstance(field.dataType, StringType):
        return StructField(
            field.name, StringType(), metadata={SQL_TYPE: f"VARCHAR({MAX_TEXT})"}
        )
    return (
        StructField(field.name, DoubleType())
        if type(field.dataType) is DecimalType
        else field
    )


SOURCE_LINE_SCHEMA = StructType([_to_source_field(field) for field in LINE_SCHEMA])


@dataclass(frozen=True)
class SourceTable:
    """A table with the 14 business columns and no primary key. Amounts and weights are doubles.

    ``order_time`` is stored as ``TIME`` in SQL databases and as a string in other stores.
    """

    store: TableStore
    name: str = SALES_TABLE

    def ensure(self) -> bool:
        """Create the table if it does not exist. Return True if it was created."""
        self.store.ensure_namespace()
        return self.store.ensure(self.name, SOURCE_LINE_SCHEMA)

    def read(self) -> DataFrame:
        """Read all invoice lines, converting ``order_time`` back to microseconds."""
        stored_df = self.store.read_as(self.name, SOURCE_LINE_SCHEMA)
        return stored_df.withColumn("order_time", parse_time_text(col("order_time")))

    def insert(self, lines: DataFrame, rejects_path: str) -> None:
        """Insert invoice lines idempotently, preserving duplicates in the input.

        Database writes commit per task, so rows inserted by an earlier attempt are skipped.
        Lines with an oversized string or invalid time are written to ``rejects_path`` untruncated.
        """
        string_columns = [
            field.name
            for field in LINE_SCHEMA
            if isinstance(field.dataType, StringType)
        ]
        violations = {name: length(name) > MAX_TEXT for name in string_columns}
        violations["order_time"] = (
            isnotnull("order_time") & valid_time(col("order_time")).isNull()
        )
        checked_df = lines.withColumn(
            "unfit_columns", concat_matching_names(violations)
        )
        overwrite_files(
            compact_partitions(checked_df.filter("unfit_columns != ''")), rejects_path
        )

        stored_df = self.read()
        missing_df = checked_df.filter("unfit_columns = ''").to(
            stored_df.schema.toNullable()
        )
        if not self.store.is_empty(self.name):
            missing_df = missing_df.exceptAll(
                _filter_by_label_ranges(stored_df, missing_df)
            )
        missing_df = missing_df.withColumn(
            "order_time", format_time_micros(col("order_time"))
        )
        # Materialize first so that nothing is inserted unless all lines are readable, and a
        # retried task does not compare against a partially loaded table.
        with create_temporary_folder(self.store.spark) as temp_dir:
            self.store.append(
                self.name,
                materialize(
                    conform_to_schema(missing_df, SOURCE_LINE_SCHEMA), temp_dir
                ),
            )


def _filter_by_label_ranges(stored_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter stored rows to the invoice number ranges in ``lines`` so the database can use an index.

    Invoice numbers in a delivery are consecutive, so the ranges include few unrelated rows.
    Each range is read separately.
    """
    invoice_number = col("invoice_number")
    bucket = floor(decode_invoice_number(invoice_number) / _INVOICES_PER_READ)
    by_bucket = lines.groupBy(length(invoice_number).alias("length"), bucket)
    bounds_df = by_bucket.agg(
        F.min(invoice_number).alias("low"), F.max(invoice_number).alias("high")
    )
    ranges = bounds_df.orderBy("length", "low").take(_MAX_READS + 1)
    has_overlap = any(
        a.length == b.length and a.high >= b.low for a, b in zip(ranges, ranges[1:])
    )
    if not 0 < len(ranges) <= _MAX_READS or has_overlap or ranges[0].length is None:
        return stored_df
    predicates = [
        invoice_number.between(low, high) & (length(invoice_number) == n)
        for n, _, low, high in ranges
    ]
    return reduce(DataFrame.union, map(stored_df.where, predicates))
