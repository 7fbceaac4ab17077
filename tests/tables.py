"""Helpers for building small input tables and comparing results against DuckDB."""

import json
import math
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema

from tallymart.expected import expected_sql
from tallymart.schemas import INPUT_TABLES, SALES_TOPIC


def line(**changes):
    """Build a complete default invoice line, overriding or adding the given columns."""
    return {
        "customer_name": "Alpha",
        "crm": "C1",
        "credit_limit": Decimal(1_500_000),
        "location": "North",
        "invoice_number": "INV00001",
        "order_date": date(2023, 12, 11),
        "order_time": 36_000_123_456,
        "product_name": "Flour",
        "product_code": "PA",
        "quantity": 2,
        "weight": Decimal(24),
        "total_weight": Decimal(48),
        "price": Decimal(2100),
        "total_price": Decimal(4200),
    } | changes


def logged(lines):
    """Convert invoice lines to transaction log rows, assigning ``line_seq`` in input order."""
    return [{"line_seq": 10 * index} | row for index, row in enumerate(lines)]


def message(row):
    """Serialize an invoice line to JSON message bytes."""

    def encode_value(value):
        return (
            (value - date(1970, 1, 1)).days if isinstance(value, date) else float(value)
        )

    return json.dumps(row, default=encode_value, separators=(",", ":")).encode()


def record(offset, value, **changes):
    """Build a sales topic record whose default timestamp increases with its offset."""
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "topic": SALES_TOPIC,
        "msg_timestamp": datetime(2025, 1, 1) + timedelta(seconds=offset),
        "timestamp_type": 0,
        "msg_value": message(value) if isinstance(value, dict) else value,
    } | changes


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def create_df(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the schema of the input table ``table_name``."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_tables(folder, **tables):
    """Append one Parquet file to each named table under ``folder`` and return the folder path."""
    for table_name, rows in tables.items():
        table_dir = Path(folder) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def track_reads(df, accumulator):
    """Add a pass-through filter that increments ``accumulator`` each time a row is evaluated."""

    @udf("boolean")
    def count_read():
        accumulator.add(1)
        return True

    return df.where(count_read())


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in INPUT_TABLES:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
    return connection


def _sort_rows(rows):
    return sorted(
        rows, key=lambda r: repr([f"{v:.6g}" if isinstance(v, float) else v for v in r])
    )


def _to_sorted_tuples(table):
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _to_sorted_tuples(df.toArrow())


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, ignoring order and float rounding error."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_doubles = isinstance(a, float) and isinstance(b, float)
            assert math.isclose(a, b, abs_tol=1e-12) if both_doubles else a == b, (
                actual_row,
                expected_row,
            )


def assert_matches_sql(df, query_name, data_dir):
    """Assert that ``df`` matches the columns, types and rows of the named reference SQL query."""
    expected = connect_duckdb(data_dir).sql(expected_sql(query_name)).to_arrow_table()
    assert df.columns == expected.column_names
    for actual_field, expected_field in zip(
        to_arrow_schema(df.schema), expected.schema, strict=True
    ):
        assert (
            pa.types.is_list(expected_field.type)
            or actual_field.type == expected_field.type
        ), actual_field.name
    assert_rows(df, _to_sorted_tuples(expected))


def remove_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
