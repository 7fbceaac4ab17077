"""Tests for source table column types, rejected rows and idempotent inserts."""

from collections import Counter
from dataclasses import dataclass, field

import pytest

from tallymart.operators.conform import create_empty_df
from tallymart.operators.star import INVOICES
from tallymart.runtime.scratch import materialize
from tallymart.sources import source_table
from tallymart.sources.source_table import SOURCE_LINE_SCHEMA, SourceTable
from tallymart.sources.stores import DatabaseStore, FolderStore
from tests.tables import assert_rows, create_df, line, logged


@dataclass(frozen=True)
class RecordingDatabase(DatabaseStore):
    """Fake database store that records SQL statements and returns empty DataFrames."""

    asked: list = field(default_factory=list)

    def _query(self, name, query, **options):
        self.asked.append(options.get("sessionInitStatement", query))
        return create_empty_df(self.spark, SOURCE_LINE_SCHEMA)


@pytest.fixture
def table(spark, home):
    table = SourceTable(FolderStore(spark, f"{home}/database"), "sales")
    assert table.ensure() and not table.ensure()
    return table


def test_insert_round_trips_times_and_rejects_out_of_range_values(spark, table, home):
    times = [0, 500_000, 86_399_999_999, None]
    valid = [line(order_time=time, customer_name="🛒" * 255) for time in times]
    invalid = [line(order_time=86_400_000_000), line(order_time=-1, crm="x" * 256)]
    table.insert(
        create_df(spark, "transaction_log", logged(valid + invalid)), f"{home}/rejects"
    )
    time_strings = ["00:00:00.000000", "00:00:00.500000", "23:59:59.999999", None]
    assert_rows(table.store.read("sales").select("order_time"), zip(time_strings))
    assert_rows(table.read().select("order_time"), zip(times))
    rejected_df = spark.read.parquet(f"{home}/rejects").select("unfit_columns")
    assert_rows(rejected_df, [("order_time",), ("crm,order_time",)])


@pytest.mark.parametrize("odd_labels", [[], [None, "VOID", "7"]])
def test_retry_inserts_only_missing_rows(spark, table, home, odd_labels):
    labels = [
        "INV99999",
        "INV99999",
        "INV100000",
        "INV1000000",
        "INV2000000",
        *odd_labels,
    ]
    lines = logged([line(invoice_number=label) for label in labels])
    for batch in (lines[::2], lines, lines):
        table.insert(create_df(spark, "transaction_log", batch), f"{home}/rejects")
    assert_rows(table.read().select("invoice_number"), zip(labels))


def test_insert_shuffles_only_when_table_is_not_empty(
    spark, table, home, monkeypatch, capsys
):
    def explain_and_materialize(df, scratch_dir):
        df.explain()
        return materialize(df, scratch_dir)

    monkeypatch.setattr(source_table, "materialize", explain_and_materialize)
    for lines, expect_shuffle in [([], False), ([line()], False), ([line()], True)]:
        table.insert(
            create_df(spark, "transaction_log", logged(lines)), f"{home}/rejects"
        )
        assert ("Exchange" in capsys.readouterr().out) == expect_shuffle
    assert table.read().count() == 1


def test_insert_preserves_nulls_and_duplicates_and_is_idempotent(spark, table, home):
    null_line = dict.fromkeys(line())
    lines = [line(), line(), null_line, null_line, line(invoice_number="", crm=None)]
    for _ in range(2):
        table.insert(
            create_df(spark, "transaction_log", logged(lines)), f"{home}/rejects"
        )
        assert Counter(map(tuple, table.read().collect())) == Counter(
            tuple(record.values()) for record in lines
        )


def test_database_is_empty_uses_exists_query(spark):
    database = RecordingDatabase(spark, "jdbc", {"dbtable": "shop.{table}"})
    assert database.is_empty("sales")
    assert database.asked == ["SELECT 1 AS one WHERE EXISTS (SELECT 1 FROM shop.sales)"]


def test_database_sql_uses_native_types_and_not_null_constraints(spark):
    database = RecordingDatabase(spark, "jdbc", {"dbtable": "shop.{table}"})
    database.create("sales", SOURCE_LINE_SCHEMA)
    database.create("invoices", INVOICES.warehouse_schema)
    SourceTable(database, "sales").read()
    source_ddl, warehouse_ddl, select_sql = database.asked
    assert source_ddl.startswith(
        'CREATE TABLE IF NOT EXISTS shop.sales ("customer_name" VARCHAR(255),'
    )
    assert '"order_date" DATE, "order_time" TIME(6),' in source_ddl
    assert '"total_amount" DOUBLE PRECISION NOT NULL,' in warehouse_ddl
    assert '"payment_received" DOUBLE PRECISION,' in warehouse_ddl
    assert 'CAST("order_time" AS VARCHAR(15))' in select_sql
