"""Tests for receivables and inventory costing on a dataset small enough to verify by hand."""

from datetime import date, datetime

import pytest

from tallymart.finance import queries
from tallymart.finance.receivables import UNMATCHED_TABLE
from tallymart.schemas import INPUT_TABLES
from tallymart.sources.stores import FolderStore
from tests.tables import assert_rows, line, logged, write_tables

SEP, OCT, NOV, DEC = (date(2024, month, 1) for month in (9, 10, 11, 12))


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    def build_rows(table_name, *values):
        return [
            dict(zip(INPUT_TABLES[table_name].names, row, strict=True))
            for row in values
        ]

    sales = [("1", SEP, 4, 100), ("1", OCT, 9, 50), ("2", DEC, -6, -30)]
    return write_tables(
        tmp_path_factory.mktemp("books"),
        transaction_log=logged(
            line(
                invoice_number=label, order_date=day, quantity=units, total_price=amount
            )
            for label, day, units, amount in sales
        ),
        payments=build_rows(
            "payments",
            *[(1, "INV00001", "C1", datetime(2024, 9, 30, 21), 60)] * 2,
            (2, "on account", "C1", None, 50),
            (3, None, "C1", datetime(2024, 12, 5), 60),
            (4, "1", "C2", None, 5),
        ),
        stock_receipts=build_rows(
            "stock_receipts",
            (2, "PA", SEP, 5, 3),
            (1, "PA", SEP, 5, 2),
            (3, "PA", NOV, 10, 7),
        ),
    )


def test_payment_is_applied_once_to_earliest_matching_invoice(spark, books, home):
    queries.invoice_balances(spark, books, home)
    balances_df = queries.invoice_balances(spark, books, home)
    expected = [(SEP, 40.0, "over 90"), (OCT, 50.0, "over 90"), (DEC, -30.0, "credit")]
    assert_rows(balances_df.select("order_date", "balance", "age_bucket"), expected)
    unmatched_df = FolderStore(spark, f"{home}/receivables").read(UNMATCHED_TABLE)
    assert_rows(unmatched_df.select("payment_id"), [(2,), (3,), (4,)])


def test_unmatched_payments_are_allocated_to_oldest_invoice_first(spark, books):
    allocations_df = queries.allocate_unmatched_payments(spark, books)
    expected = [(3, SEP, 40), (3, OCT, 20), (2, OCT, 30), (2, None, 20), (4, None, 5)]
    assert_rows(allocations_df.select("payment_id", "order_date", "amount"), expected)


def test_statements_cover_each_local_month_with_open_balance(spark, books):
    expected = [(SEP, 0, 100, 0, 100), (OCT, 100, 50, 60, 90), (NOV, 90, 0, 0, 90)]
    statements_df = queries.customer_statements(spark, books).drop("crm")
    assert_rows(statements_df, [*expected, (DEC, 90, -30, 60, 0)])


def test_shortfall_is_costed_on_stock_receipt_and_reversed_by_returns(spark, books):
    margins_df = queries.product_gross_margin(spark, books)
    costs_df = margins_df.select(
        "month_start", "cost_of_sales", "stock_value", "uncosted_units"
    )
    assert_rows(
        costs_df,
        [(SEP, 8, 17, 0), (OCT, 17, 0, 3), (NOV, 21, 49, 0), (DEC, -30, 79, 0)],
    )
