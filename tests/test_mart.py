"""End-to-end pipeline and failure recovery tests on small, hand-written datasets."""

import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tallymart.operators import queries as steps
from tallymart.operators.star import (
    CUSTOMER,
    INVENTORY,
    INVOICES,
    STAGING_ROW_SCHEMA,
    STAR_TABLES,
    union_tables,
)
from tallymart.plans import queries
from tallymart.plans.capture import Catalogs, capture_orders
from tallymart.plans.clean_log import deduplicate_lines
from tallymart.plans.inventory import InventoryTotals
from tallymart.plans.load import load_warehouse
from tallymart.plans.mart import Mart
from tallymart.runtime.streams import ForeignStreamError, StreamRun
from tallymart.sources import files, stores
from tallymart.sources.batch_table import BatchTable
from tallymart.sources.files import read_table, table_path
from tallymart.sources.log import TransactionLog
from tallymart.sources.staging import Staging, StagingExport
from tallymart.streaming.publish import PUBLISHED_CHANGE_SCHEMA, publish_log
from tests.tables import (
    assert_matches_sql,
    assert_rows,
    track_reads,
    remove_last_commit,
    create_df,
    line,
    logged,
    record,
    collect_sorted_rows,
    write_tables,
)

DEC_11 = date(2023, 12, 11)
DEC_30 = date(2024, 12, 30)


def make_sale_line(name, product_code, weight, price, quantity, **overrides):
    weight, price = Decimal(weight), Decimal(price)
    totals = {"total_weight": quantity * weight, "total_price": quantity * price}
    product = {
        "product_name": name,
        "product_code": product_code,
        "weight": weight,
        "price": price,
    }
    return line(quantity=quantity, **product, **totals, **overrides)


BETA_CUSTOMER = {
    "crm": "C2",
    "customer_name": "Beta",
    "location": "South",
    "credit_limit": 1_000_000,
}
THIRD_INVOICE = {
    "invoice_number": "INV00003",
    "order_date": DEC_30,
    "credit_limit": 1_750_000,
}
SAMPLE_LINES = [
    make_sale_line("Flour", "PA", "24", "2100", 2),
    make_sale_line("Rice", "PB", "10", "999.99", 1),
    make_sale_line(
        "Flour",
        "PA",
        "24",
        "2100",
        5,
        invoice_number="2",
        order_time=39_900_000_000,
        **BETA_CUSTOMER,
    ),
    make_sale_line(
        "Salt", "PC", "0.5", "40.10", 3, order_time=86_399_000_000, **THIRD_INVOICE
    ),
    make_sale_line(
        "Salt", "PC", "0.5", "40.10", 1, order_time=86_399_999_999, **THIRD_INVOICE
    ),
]
EXPECTED_WAREHOUSE = {
    "sales_fact": [
        (1, DEC_11, "PA", 4200.0, 48.0),
        (1, DEC_11, "PB", 999.99, 10.0),
        (2, DEC_11, "PA", 10500.0, 120.0),
        (3, DEC_30, "PC", 160.4, 2.0),
    ],
    "time_dimension": [
        (DEC_11, 11, 12, "11:05:00", 50, 2023),
        (DEC_30, 30, 12, "23:59:59", 1, 2024),
    ],
    "customer_dimension": [
        ("C1", 1.75e6, "Alpha", "North"),
        ("C2", 1e6, "Beta", "South"),
    ],
    "invoice_dimension": [
        (1, "C1", DEC_11, 5199.99, None, None),
        (2, "C2", DEC_11, 10500.0, None, None),
        (3, "C1", DEC_30, 160.4, None, None),
    ],
    "logistics_dimension": [
        (1, "C1", "North", 58.0),
        (2, "C2", "South", 120.0),
        (3, "C1", "North", 2.0),
    ],
    "product_dimension": [
        ("PA", "Flour", 24.0),
        ("PB", "Rice", 10.0),
        ("PC", "Salt", 0.5),
    ],
    "inventory_track_dimension": [
        ("PA", DEC_11, 7),
        ("PB", DEC_11, 1),
        ("PC", DEC_30, 4),
    ],
}


def order(order_key, quantity=1):
    ordered_at = datetime(2023, 12, 11, 9)
    return line(order_key=order_key, quantity=quantity, ordered_at=ordered_at)


@pytest.fixture
def catalogs(spark):
    entries = [line(entry_no=1)]
    return Catalogs(
        create_df(spark, "customer_catalog", entries),
        create_df(spark, "product_catalog", entries),
    )


@pytest.fixture
def mart(spark, home):
    return Mart.at(spark, home, topic={"path": table_path(home, "topic_records")})


def assert_expected_warehouse(mart):
    for name, df in mart.warehouse.read_all().items():
        assert_rows(df, EXPECTED_WAREHOUSE[name])


def test_refresh_handles_out_of_order_records(mart):
    for offsets in ([0, 2], [3, 4], [1]):
        write_tables(
            mart.home,
            topic_records=[record(offset, SAMPLE_LINES[offset]) for offset in offsets],
        )
        mart.refresh()
        mart.staging.compact()
    assert_expected_warehouse(mart)
    assert mart.staging.superseded()


def test_stream_resumes_after_backfill(spark, mart):
    write_tables(mart.home, topic_records=[record(0, line(crm="wrong"))])
    mart.stage()
    log_df = create_df(
        spark,
        "transaction_log",
        logged([*SAMPLE_LINES[:3], line(invoice_number="VOID")]),
    )
    mart.backfill(log_df)
    write_tables(
        mart.home,
        topic_records=[record(offset, SAMPLE_LINES[offset]) for offset in (3, 4)],
    )
    mart.refresh()
    assert_expected_warehouse(mart)
    rejects_df = spark.read.parquet(mart.rejects_path("backfill"))
    assert_rows(
        rejects_df.select("invoice_number", "null_columns"),
        [("VOID", "invoice_number")],
    )


def test_rejected_row_is_loaded_after_update_fills_null_column(spark, mart):
    write_tables(mart.home, topic_records=[record(0, line(credit_limit=None))])
    mart.refresh()
    rejects_df = spark.read.parquet(mart.rejects_path("load") + "/customer_dimension")
    assert_rows(rejects_df, [("C1", None, "Alpha", "North", "credit_limit")])
    assert mart.warehouse.read(CUSTOMER).isEmpty()
    write_tables(mart.home, topic_records=[record(1, line())])
    mart.refresh()
    assert_rows(mart.warehouse.read(CUSTOMER), [("C1", 1.5e6, "Alpha", "North")])


def stage_in_batches(mart, *batches):
    for batch_index, lines in enumerate(batches):
        records = [record(100 * batch_index + i, row) for i, row in enumerate(lines)]
        write_tables(mart.home, topic_records=records)
        mart.stage()


def test_load_merges_batches_once_for_valid_and_rejected_rows(spark, mart, monkeypatch):
    unpriced_line = line(invoice_number="2", total_price=None)
    first_batch = [line(total_price=None), unpriced_line, line(crm=None)]
    stage_in_batches(
        mart, first_batch, [], [line(), line(), unpriced_line | {"customer_name": None}]
    )
    staged_count = sum(
        mart.staging.stored(table).stored_rows().count() for table in STAR_TABLES
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_scan = BatchTable._scan
    monkeypatch.setattr(
        BatchTable, "_scan", lambda *args: track_reads(original_scan(*args), rows_read)
    )
    mart.load()
    assert rows_read.value == staged_count
    assert_rows(mart.warehouse.read(INVOICES), [(1, "C1", DEC_11, 8400.0, None, None)])
    assert mart.warehouse.read(CUSTOMER).isEmpty()
    expected_rejects = {
        "invoice_dimension": [(2, "C1", DEC_11, None, None, None, "total_amount")],
        "customer_dimension": [("C1", 1.5e6, None, "North", "customer_name")],
        "product_dimension": [],
    }
    for name, rows in expected_rejects.items():
        assert_rows(spark.read.parquet(f"{mart.rejects_path('load')}/{name}"), rows)


def test_load_writes_small_merged_table_as_single_file(mart):
    lines = [line(invoice_number=str(number)) for number in range(40)]
    stage_in_batches(mart, lines, lines)
    mart.load()
    assert len(mart.warehouse.read(INVOICES).inputFiles()) == 1


def test_failed_load_preserves_tables_and_next_refresh_recovers(mart, monkeypatch):
    def fail_on_sales(df, path):
        failing_df = df.filter("raise_error('lost the warehouse') IS NULL")
        files.overwrite_files(failing_df if "sales_fact" in path else df, path)

    records = [record(offset, row) for offset, row in enumerate(SAMPLE_LINES)]
    write_tables(mart.home, topic_records=records[:2])
    mart.refresh()
    snapshot = {
        name: collect_sorted_rows(df) for name, df in mart.warehouse.read_all().items()
    }
    write_tables(mart.home, topic_records=records[2:])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost the warehouse"
    ):
        patch.setattr(stores, "overwrite_files", fail_on_sales)
        mart.refresh()
    assert {
        name: collect_sorted_rows(df) for name, df in mart.warehouse.read_all().items()
    } == snapshot
    mart.refresh()
    assert_expected_warehouse(mart)


def test_keeps_latest_record_regardless_of_log_batching(spark, mart, monkeypatch):
    monkeypatch.setattr(files, "BATCH_BYTES_PER_TASK", 1)
    history_df = create_df(spark, "transaction_log", logged(SAMPLE_LINES))
    mart.log.ensure(history_df.repartitionByRange(3, "line_seq"))
    for age_minutes, file in enumerate(
        sorted(Path(mart.home, "log").rglob("*.parquet"))
    ):
        os.utime(file, (0, file.stat().st_mtime - 60 * age_minutes))
    publish_log(mart.log, mart.topic, StreamRun(f"{mart.home}/publishing"))
    assert len(list(Path(mart.home, "publishing", "commits").glob("[0-9]*"))) == 3
    mart.refresh()
    assert_expected_warehouse(mart)


def test_backfill_and_hourly_pipeline_do_not_double_count_history(
    spark, mart, catalogs
):
    mart.setup(create_df(spark, "transaction_log", logged(SAMPLE_LINES)))
    mart.stage()
    mart.backfill()
    write_tables(mart.home, order_lines=[order(1)])
    mart.run_hourly_chain(table_path(mart.home, "order_lines"), catalogs)
    invoices_df = mart.warehouse.read(INVOICES).select("invoice_number", "total_amount")
    assert_rows(invoices_df, [(1, 5199.99), (2, 10500.0), (3, 160.4), (4, 2100.0)])


def test_refresh_fails_after_incomplete_backfill(spark, mart):
    log_df = create_df(spark, "transaction_log", logged(SAMPLE_LINES))
    with pytest.raises(Exception, match="unreadable"):
        mart.backfill(
            log_df.withColumn("quantity", raise_error("unreadable").cast("int"))
        )
    with pytest.raises(RuntimeError, match="backfill has not finished"):
        mart.refresh()


def test_second_publisher_is_rejected_even_after_empty_change_feed(mart, catalogs):
    write_tables(mart.home, change_events=[], order_lines=[order(1)])
    mart.publish_changes(table_path(mart.home, "change_events"))
    with pytest.raises(ForeignStreamError):
        mart.capture(table_path(mart.home, "order_lines"), catalogs)


def test_published_changes_get_unique_offsets_in_lsn_order_per_batch(mart):
    def make_change_event(lsn):
        source = {"schema": "public", "table": "transactions", "lsn": lsn}
        return {"ts_ms": 1, "op": "r", "source": source, "after": line()}

    for lsns in ([9, 7, 7, None], [7, 7]):
        write_tables(mart.home, change_events=map(make_change_event, lsns))
        mart.publish_changes(table_path(mart.home, "change_events"))
    records = mart.topic.read(PUBLISHED_CHANGE_SCHEMA).orderBy("msg_offset").collect()
    assert [row.lsn for row in records] == [None, 7, 7, 9, 7, 7]
    assert len({row.msg_offset for row in records}) == 6


def test_subsequent_batches_are_captured_without_scanning_log(spark, mart, catalogs):
    mart.log.ensure(create_df(spark, "transaction_log", logged(SAMPLE_LINES)))
    for file in Path(mart.home, "log").rglob("*.parquet"):
        file.write_text("deliberately corrupted for the test")
    for quantity, invoice_number in [(1, "INV00004"), (2, "INV00005"), (1, "INV00004")]:
        orders_df = create_df(spark, "order_lines", [order(1, quantity)])
        captured_df = capture_orders(orders_df, catalogs, mart.log)
        assert_rows(
            captured_df.select("invoice_number", "quantity"),
            [(invoice_number, quantity)],
        )


def test_inventory_merge_accepts_new_lines_and_rejects_partial_overlap(spark, home):
    totals = InventoryTotals(spark, home)
    lines = logged([line(), line(), line()])
    for batch in (lines[:1], lines[1:2], lines[:1]):
        totals.merge(create_df(spark, "transaction_log", batch))
    with pytest.raises(ValueError, match="are merged"):
        totals.merge(create_df(spark, "transaction_log", lines))
    assert_rows(totals.read().select("total_quantity"), [(4,)])


def test_batch_aggregates_include_lines_with_null_keys(spark, home):
    lines = [line(), line(location=None), line(crm=None), line(invoice_number="VOID")]
    write_tables(home, transaction_log=logged(lines))
    assert_rows(steps.inventory_track_dim(spark, home), [("PA", DEC_11, 8)])
    invoices_df = steps.invoice_dim(spark, home).drop("order_date")
    assert_rows(invoices_df, [(1, "C1", 8400), (1, None, 4200), (None, "C1", 4200)])


def test_unreadable_staging_table_leaves_warehouse_unchanged(
    spark, mart, small_dir, odd_dir
):
    class UnreadableInventory(StagingExport):
        def read(self, table):
            df = super().read(table)
            return (
                df.filter("raise_error('unreadable') IS NULL")
                if table is INVENTORY
                else df
            )

    def snapshot_warehouse():
        return {
            name: collect_sorted_rows(df)
            for name, df in mart.warehouse.read_all().items()
        }

    rejects_path = mart.rejects_path("load")
    load_warehouse(StagingExport(spark, small_dir), mart.warehouse, rejects_path)
    snapshot = snapshot_warehouse()
    with pytest.raises(Exception, match="unreadable"):
        load_warehouse(
            UnreadableInventory(spark, odd_dir), mart.warehouse, rejects_path
        )
    assert snapshot_warehouse() == snapshot


def test_invoice_numbers_continue_from_max_and_are_stable_on_retry(
    spark, mart, catalogs
):
    history = logged(
        [line(invoice_number=label) for label in ("INV100000", "INV99999", "VOID")]
    )
    mart.log.ensure(create_df(spark, "transaction_log", history))
    orders_df = create_df(
        spark, "order_lines", [order(70, 1), order(8, 2), order(70, 1)]
    )
    for _ in range(2):
        captured_df = capture_orders(orders_df, catalogs, mart.log, batch_id=0)
        expected = [("INV100001", 2), ("INV100002", 1), ("INV100002", 1)]
        assert_rows(captured_df.select("invoice_number", "quantity"), expected)
    log_df = mart.log.read().orderBy("line_seq")
    assert log_df.select("line_seq").distinct().count() == log_df.count() == 6
    assert_rows(
        log_df.limit(3),
        collect_sorted_rows(create_df(spark, "transaction_log", history)),
    )


def test_hourly_pipeline_stops_on_failure_and_retries_idempotently(
    mart, catalogs, monkeypatch
):
    orders_path = table_path(mart.home, "order_lines")
    original_append = TransactionLog.append

    def append_and_fail(log, *args):
        original_append(log, *args)
        raise OSError("stopped after the append")

    write_tables(mart.home, order_lines=[order(1), order(2, 2)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TransactionLog, "append", append_and_fail)
        mart.run_hourly_chain(orders_path, catalogs)
    assert not mart.warehouse.store.exists(INVOICES.warehouse_name)

    mart.run_hourly_chain(orders_path, catalogs)
    for step in ("capture", "publish", "stage"):
        remove_last_commit(f"{mart.home}/checkpoints/{step}")
    write_tables(mart.home, order_lines=[order(0, 3)])
    mart.run_hourly_chain(orders_path, catalogs)
    invoices_df = mart.warehouse.read(INVOICES).select("invoice_number", "total_amount")
    assert_rows(invoices_df, [(1, 2100.0), (2, 4200.0), (3, 6300.0)])


def test_order_split_across_files_gets_one_invoice(mart, catalogs, monkeypatch):
    monkeypatch.setattr(files, "BATCH_BYTES_PER_TASK", 1)
    for _ in range(2):
        write_tables(mart.home, order_lines=[order(1)])
    mart.capture(table_path(mart.home, "order_lines"), catalogs)
    assert_rows(mart.log.read().select("invoice_number"), [("INV00001",)] * 2)


@pytest.mark.usefixtures("no_broadcast")
def test_capture_reads_each_order_batch_once(spark, mart, catalogs, monkeypatch):
    def stream_files_with_tracking(*args, **kwargs):
        return track_reads(files.stream_files(*args, **kwargs), rows_read)

    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr("tallymart.plans.mart.stream_files", stream_files_with_tracking)
    orders = [
        order(5),
        order(5),
        order(2) | {"crm": None},
        order(9) | {"product_code": None},
    ]
    for batch in ([], orders):
        write_tables(mart.home, order_lines=batch)
        mart.capture(table_path(mart.home, "order_lines"), catalogs)
    lines_df = mart.log.read().select("invoice_number", "customer_name", "total_price")
    duplicate_rows = [("INV00002", "Alpha", 2100)] * 2
    assert_rows(
        lines_df,
        [("INV00001", None, 2100), *duplicate_rows, ("INV00003", "Alpha", None)],
    )
    assert rows_read.value == len(orders)


def test_inventory_merge_is_idempotent(spark, odd_dir, home):
    queries.merge_inventory_totals(spark, odd_dir, home)
    rerun_df = queries.merge_inventory_totals(spark, odd_dir, home)
    assert_matches_sql(rerun_df, "merge_inventory_totals", odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "backfill_star_schema",
        "dedupe_log_lines",
        "export_invoice_documents",
        "load_warehouse",
    ],
)
def test_rerun_overwrites_previous_output(
    spark, small_dir, odd_dir, home, set_conf, name
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    job = getattr(queries, name)
    job(spark, small_dir, home)
    assert_matches_sql(job(spark, odd_dir, home), name, odd_dir)


def test_deduplication_is_idempotent(spark, odd_dir):
    deduplicated_df = deduplicate_lines(
        read_table(spark, odd_dir, "transaction_log")
    ).drop("copy_count")
    assert_rows(
        deduplicate_lines(deduplicated_df),
        [(*row, 1) for row in collect_sorted_rows(deduplicated_df)],
    )


def test_setup_preserves_existing_staging_tables(spark, small_dir, odd_dir, home):
    staging = Staging.at(spark, home)
    assert len(staging.ensure(StagingExport(spark, small_dir))) == 7
    assert staging.ensure(StagingExport(spark, odd_dir)) == set()
    assert_matches_sql(
        union_tables(staging.read_all(), STAGING_ROW_SCHEMA), "scan_staging", small_dir
    )
