"""Sales reports: totals by calendar period and star schema dimension."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    struct,
    trunc,
    when,
)

from tallymart.functions.amounts import money_sum, sum_or_zero, weight_sum
from tallymart.functions.clock import calendar_parts
from tallymart.operators.conform import append_null_row
from tallymart.operators.messages import with_invoice_numbers
from tallymart.operators.skew import lookup_join
from tallymart.operators.star import CUSTOMER, INVOICES, SALES, TIME
from tallymart.schemas import MONEY_TOTAL, WEIGHT_TOTAL
from tallymart.sources.staging import Staging, StagingExport


def build_sales_cube(staging: Staging | StagingExport) -> DataFrame:
    """Build a cube of the sales fact table by month, customer location and product.

    ``cube_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for location and 1 for
    product. An invoice shared by several customers is assigned to the lowest customer code to
    avoid double counting. Facts are pre-aggregated to the cube's finest grain before being
    expanded into eight grouping sets.
    """
    invoice_keys = ["invoice_number", "order_date"]
    buyers_df = (
        staging.read(INVOICES).groupBy(*invoice_keys).agg(F.min("crm").alias("crm"))
    )
    locations_df = lookup_join(
        buyers_df, staging.read(CUSTOMER).select("crm", "location"), ["crm"]
    ).drop("crm")
    dates_df = staging.read(TIME).select("order_date", "year", "month")
    totals_df = (
        lookup_join(
            lookup_join(staging.read(SALES), dates_df, ["order_date"]),
            locations_df,
            invoice_keys,
        )
        .groupBy(struct("year", "month").alias("period"), "location", "product_code")
        .agg(
            count("*").alias("fact_rows"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("total_weight").alias("total_weight"),
        )
    )
    cube_df = totals_df.cube("period", "location", "product_code").agg(
        grouping_id().cast("int").alias("cube_level"),
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
        F.sum("total_weight").cast(WEIGHT_TOTAL).alias("total_weight"),
    )
    return cube_df.select("cube_level", "period.*", *totals_df.drop("period").columns)


def build_calendar_rollup(log_df: DataFrame) -> DataFrame:
    """Roll up sales by day, month and year, with a grand total.

    Distinct invoice and customer counts are exact. Counting each key only on its first day in a
    period makes them additive, so the rollup expands only a few rows per day, regardless of the
    number of invoices.
    """
    lines_df = with_invoice_numbers(log_df.filter(isnotnull("order_date")))
    daily_df = lines_df.groupBy("order_date").agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_price").alias("amount"),
        F.sum("total_weight").alias("weight"),
    )
    for key in ("invoice_number", "crm"):
        daily_df = daily_df.unionByName(
            _count_first_occurrences(lines_df, key), allowMissingColumns=True
        )

    def distinct_count(key: str) -> Column:
        return (
            when(grouping("day") == 0, sum_or_zero(f"{key}_day"))
            .when(grouping("month") == 0, sum_or_zero(f"{key}_month"))
            .when(grouping("year") == 0, sum_or_zero(f"{key}_year"))
            .otherwise(sum_or_zero(f"{key}_all"))
        )

    grain = (
        when(isnotnull("day"), "day")
        .when(isnotnull("month"), "month")
        .when(isnotnull("year"), "year")
        .otherwise("all")
    )
    return (
        append_null_row(daily_df)
        .withColumns(calendar_parts(col("order_date")))
        .rollup("year", "month", "day")
        .agg(
            sum_or_zero("lines").alias("line_count"),
            distinct_count("invoice_number").alias("invoice_count"),
            distinct_count("crm").alias("customer_count"),
            sum_or_zero("quantity").alias("total_quantity"),
            money_sum("amount").alias("total_amount"),
            weight_sum("weight").alias("total_weight"),
        )
        .filter((col("line_count") > 0) | (grouping("year") == 1))
        .select(grain.alias("grain"), "*")
    )


def _count_first_occurrences(lines_df: DataFrame, key: str) -> DataFrame:
    """Count ``key`` values per ``order_date`` first seen that day, month, year and overall.

    Deduplicating first limits each window partition to one row per day, even for hot keys.
    """
    key_dates_df = lines_df.select(key, "order_date").distinct()
    previous_date = lag("order_date").over(
        Window.partitionBy(key).orderBy("order_date")
    )

    def count_new_since(start: Column) -> Column:
        return count(when(isnull("previous") | (col("previous") < start), col(key)))

    return (
        key_dates_df.withColumn("previous", previous_date)
        .groupBy("order_date")
        .agg(
            count(key).alias(f"{key}_day"),
            count_new_since(trunc("order_date", "month")).alias(f"{key}_month"),
            count_new_since(trunc("order_date", "year")).alias(f"{key}_year"),
            count(when(isnull("previous"), col(key))).alias(f"{key}_all"),
        )
    )
