"""Entry points that run each report on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.reports import customers, deliveries, estimates, products, sales
from tallymart.runtime.scratch import create_scratch_folder
from tallymart.sources.files import read_table
from tallymart.sources.staging import StagingExport


def star_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of staged sales by month, customer location and product."""
    return sales.build_sales_cube(StagingExport(spark, data_dir))


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, invoices and customers by day, month and year, with a grand total."""
    return sales.build_calendar_rollup(read_table(spark, data_dir, "transaction_log"))


def weekly_product_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly sales and week-over-week growth per product."""
    return products.compute_weekly_growth(
        read_table(spark, data_dir, "transaction_log")
    )


def top_products_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per location and month."""
    return products.get_top_products_by_location(
        read_table(spark, data_dir, "transaction_log")
    )


def product_moving_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7- and 28-day units sold per product, including days without sales."""
    return products.compute_rolling_demand(
        read_table(spark, data_dir, "transaction_log")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.compute_abc_classes(read_table(spark, data_dir, "transaction_log"))


def customer_credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's rolling 30-day spend with the credit limit in effect."""
    return customers.compute_credit_exposure(
        read_table(spark, data_dir, "transaction_log")
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, report_date: date = date(2025, 1, 31)
) -> DataFrame:
    """Compute RFM (recency, frequency, monetary) scores for each customer."""
    return customers.compute_rfm_scores(
        read_table(spark, data_dir, "transaction_log"), report_date
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for monthly customer cohorts."""
    return customers.compute_cohorts(read_table(spark, data_dir, "transaction_log"))


def location_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipment counts and weights per location and day."""
    return deliveries.compute_daily_load(read_table(spark, data_dir, "transaction_log"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HLL sketches and estimate distinct customers and invoices per location and month."""
    log_df = read_table(spark, data_dir, "transaction_log")
    sketches_df = estimates.write_buyer_summaries(
        log_df, f"{create_scratch_folder(spark)}/buyer_summaries"
    )
    return estimates.estimate_distinct_buyers(sketches_df)


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice value per month."""
    return estimates.estimate_invoice_quantiles(
        read_table(spark, data_dir, "transaction_log")
    )
