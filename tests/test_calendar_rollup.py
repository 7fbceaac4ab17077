"""Tests that the calendar rollup has exact counts at every grain without invoice fan-out."""

from datetime import date

from tallymart.reports.sales import build_calendar_rollup
from tests.tables import assert_rows, create_df, line, logged


def test_counts_distinct_invoices_and_customers_per_period(spark):
    sales = [
        ("INV00001", "C1", date(2023, 12, 1)),
        ("INV00001", "C1", date(2023, 12, 1)),
        ("1", "c1", date(2023, 12, 31)),
        ("1", "C1", date(2024, 1, 1)),
        ("1", "C1", date(2024, 12, 1)),
        ("2", "C1", date(2024, 12, 1)),
        ("no label", None, date(2024, 12, 2)),
        ("3", "C3", None),
    ]
    lines = logged(
        line(invoice_number=label, crm=crm, order_date=day) for label, crm, day in sales
    )
    report_df = build_calendar_rollup(create_df(spark, "transaction_log", lines))
    assert_rows(
        report_df.drop("total_amount", "total_weight"),
        [
            ("day", 2023, 12, 1, 2, 1, 1, 4),
            ("day", 2023, 12, 31, 1, 1, 1, 2),
            ("day", 2024, 1, 1, 1, 1, 1, 2),
            ("day", 2024, 12, 1, 2, 2, 1, 4),
            ("day", 2024, 12, 2, 1, 0, 0, 2),
            ("month", 2023, 12, None, 3, 1, 2, 6),
            ("month", 2024, 1, None, 1, 1, 1, 2),
            ("month", 2024, 12, None, 3, 2, 1, 6),
            ("year", 2023, None, None, 3, 1, 2, 6),
            ("year", 2024, None, None, 4, 2, 1, 8),
            ("all", None, None, None, 7, 2, 2, 14),
        ],
    )


def test_rollup_input_size_is_independent_of_invoice_count(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_rollup = dataframe_cls.rollup
    row_counts = []

    def rollup_spy(df, *columns):
        row_counts.append(df.count())
        return original_rollup(df, *columns)

    monkeypatch.setattr(dataframe_cls, "rollup", rollup_spy)
    for invoice_count in (2, 200):
        lines = logged(
            line(invoice_number=str(n), crm=f"C{n}") for n in range(invoice_count)
        )
        build_calendar_rollup(create_df(spark, "transaction_log", lines))
    small_run_count, large_run_count = row_counts
    assert small_run_count == large_run_count
