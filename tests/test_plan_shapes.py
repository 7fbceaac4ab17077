"""Tests that physical query plans avoid unnecessary reads and shuffles."""

import re

import pytest

from tallymart.queries import get_all_queries


@pytest.fixture
def plan_of(spark, small_dir, capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")

    def explain_query(name):
        get_all_queries()[name](spark, small_dir).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "sales_fact",
        "invoice_dim",
        "inventory_track_dim",
        "customer_dim",
        "latest_by_key",
    ],
)
def test_keyed_table_uses_partial_aggregation_and_one_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1
    assert "partial_" in plan
    assert "Window" not in plan


def test_unused_columns_are_pruned(plan_of):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>", plan_of("weekly_product_growth")
    )[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "order_date",
        "product_code",
        "quantity",
        "total_price",
    ]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("decode_sales_lines", "EqualTo(topic,postgres.public.transactions)"),
        ("cdc_select_tables", "EqualNullSafe(source.table,transactions)"),
        ("latest_by_key", "IsNotNull(crm)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in re.search(r"PushedFilters: \[(.*?)\]", plan_of(name))[1]


def test_top_products_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of("top_products_by_location")
    )


def test_date_gaps_are_filled_without_join_or_extra_shuffle(plan_of):
    plan = plan_of("product_moving_demand")
    assert plan.count("Exchange") == 2
    assert "Join" not in plan
