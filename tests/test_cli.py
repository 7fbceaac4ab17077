"""Tests for the CLI, invoked as a scheduler would call it."""

import pytest

from tallymart.cli import main
from tallymart.operators.star import INVOICES
from tallymart.plans.mart import Mart
from tallymart.queries import get_all_queries
from tallymart.runtime.streams import ForeignStreamError
from tallymart.sources.files import table_path
from tests.tables import assert_matches_sql


def test_mart_commands_end_to_end(spark, small_dir, home, capsys):
    def run_command(command, **tables):
        path_args = [
            f"--{option}={table_path(small_dir, name)}"
            for option, name in tables.items()
        ]
        main([command, "--home", home, *path_args])
        return capsys.readouterr().out

    def assert_invoices_loaded():
        invoices_df = Mart.at(spark, home).warehouse.read(INVOICES)
        assert_matches_sql(invoices_df, "orders_to_warehouse", small_dir)

    assert "sales_fact" in run_command("setup", history="transaction_log")
    assert "nothing" in run_command("setup")
    run_command("refresh")
    run_command(
        "hourly",
        orders="order_lines",
        customers="customer_catalog",
        products="product_catalog",
    )
    assert_invoices_loaded()
    assert "staging/sales/segment=batch-0" in run_command("compact")
    run_command("backfill")
    run_command("load")
    assert_invoices_loaded()
    with pytest.raises(ForeignStreamError):
        run_command("publish-changes", feed="change_events")
    run_command("archive")
    assert (
        spark.read.parquet(f"{home}/archive").count()
        == Mart.at(spark, home).log.read().count()
    )


def test_change_feed_populates_mart(spark, small_dir, home):
    main(
        [
            "publish-changes",
            "--home",
            home,
            "--feed",
            table_path(small_dir, "change_events"),
        ]
    )
    main(["refresh", "--home", home])
    assert not Mart.at(spark, home).warehouse.read(INVOICES).isEmpty()


def test_query_writes_full_result(spark, small_dir, home):
    main(["query", "customer_cohorts", "--data", small_dir, "--output", home])
    assert_matches_sql(spark.read.parquet(home), "customer_cohorts", small_dir)


def test_lists_all_queries_and_rejects_unknown_query(capsys):
    main(["queries"])
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())
    with pytest.raises(SystemExit, match="unknown query"):
        main(["query", "no_such_query", "--data", "anywhere"])
