"""Tests that approximate aggregates stay within their error bounds."""

from decimal import Decimal

import pytest

from tallymart.expected import expected_sql
from tallymart.reports import estimates, queries
from tests.tables import (
    assert_rows,
    connect_duckdb,
    create_df,
    line,
    logged,
    collect_sorted_rows,
)


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request, no_broadcast):
    return request.getfixturevalue(request.param)


def test_distinct_buyer_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        """SELECT location, date_trunc('month', order_date)::DATE AS month_start,
                  count(*), count(DISTINCT crm), count(DISTINCT invoice_number)
           FROM transaction_log WHERE location IS NOT NULL AND order_date IS NOT NULL
           GROUP BY CUBE (location, month_start)"""
    )
    expected = {row[:2]: row[2:] for row in exact_counts.fetchall()}
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_distinct_buyers(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    for key, (line_count, *distinct_counts) in expected.items():
        assert actual[key][0] == line_count
        assert list(actual[key][1:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_distinct_estimates_count_empty_strings_and_ignore_nulls(spark, home):
    log_df = create_df(
        spark, "transaction_log", logged([line(crm="", invoice_number=None)])
    )
    buyers_df = estimates.estimate_distinct_buyers(
        estimates.write_buyer_summaries(log_df, home)
    )
    assert_rows(buyers_df.select("customer_estimate", "invoice_estimate"), [(1, 0)] * 4)


def test_invoice_quantiles_are_within_rank_error_bound(spark, data_dir):
    totals_by_month = connect_duckdb(data_dir).sql(
        f"""SELECT date_trunc('month', order_date)::DATE, list(value ORDER BY value)
            FROM (SELECT invoice_number, crm, order_date, sum(total_price) AS value
                  FROM ({expected_sql("numbered_log")}) GROUP BY ALL)
            WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""
    )
    exact_totals = dict(totals_by_month.fetchall())
    actual = collect_sorted_rows(queries.approx_invoice_quantiles(spark, data_dir))
    assert {month: count for month, count, *_ in actual} == {
        m: len(v) for m, v in exact_totals.items()
    }
    for month, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(exact_totals[month], 1)
                if value == quantile
            ]
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("9999999999999999.99")
    log_df = create_df(spark, "transaction_log", logged([line(total_price=amount)]))
    assert_rows(
        estimates.estimate_invoice_quantiles(log_df).select("p50", "p99"),
        [(amount, amount)],
    )
