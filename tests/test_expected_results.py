"""Tests that every query with reference SQL returns the same result as DuckDB."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tallymart.expected import has_expected_sql
from tallymart.queries import get_all_queries
from tallymart.streaming import hourly
from tests.tables import assert_matches_sql, assert_rows

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_expected_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
# These queries report on their own execution, so they return rows even for empty input.
REPORTING_QUERIES = (
    "enforce_required_columns",
    "stage_chosen_topics",
    "stream_progress_log",
)

# Physical operators that run outside the JVM or scale with the product of their input sizes.
UNSCALABLE_OPERATORS = (
    "EvalPython",
    "InPandas",
    "InArrow",
    "CartesianProduct",
    "NestedLoopJoin",
)


def assert_scalable(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


@pytest.fixture
def guarded_writes(monkeypatch):
    """Check the physical plan of every write, since a job returns only a scan of its output."""

    def with_plan_check(write):
        def checked_write(writer, *args, **kwargs):
            assert_scalable(writer._df)
            write(writer, *args, **kwargs)

        return checked_write

    for method in ("save", "parquet", "insertInto", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_check(getattr(DataFrameWriter, method))
        )


def check(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable(result_df)
    assert_matches_sql(result_df, name, data_dir)


@pytest.mark.usefixtures("guarded_writes")
def test_detects_cross_join_in_write_plan(spark, small_dir, monkeypatch):
    original_hourly_sales = hourly.hourly_sales
    monkeypatch.setattr(
        hourly,
        "hourly_sales",
        lambda df: original_hourly_sales(df.crossJoin(spark.range(2))),
    )
    with pytest.raises(StreamingQueryException, match="NestedLoopJoin"):
        QUERIES["stream_hourly_sales"](spark, small_dir)


@pytest.mark.usefixtures("guarded_writes")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, medium_dir, side_by_side):
    side_by_side(partial(check, spark, medium_dir))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_without_broadcast_joins(
    spark, odd_dir, side_by_side
):
    side_by_side(partial(check, spark, odd_dir))


@pytest.mark.parametrize(
    "name",
    [
        "capture_orders",
        "compact_staging_tables",
        "count_invoices",
        "customer_account_groups",
        "customer_history",
        "frequent_product_sets",
        "orders_to_warehouse",
        "profile_transaction_log",
        "sales_calendar_rollup",
        "stream_credit_alerts",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, side_by_side):
    side_by_side(partial(check, spark, empty_dir))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITHOUT_SQL if name not in REPORTING_QUERIES]
)
def test_estimates_and_models_handle_empty_tables(spark, empty_dir, name):
    grand_total_rows = {"approx_distinct_buyers": [(None, None, 0, 0, 0)]}
    assert_rows(QUERIES[name](spark, empty_dir), grand_total_rows.get(name, []))
