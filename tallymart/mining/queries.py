"""Entry points that run each mining model on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.mining import (
    accounts,
    baskets,
    centrality,
    demand,
    lapse,
    recommend,
    segments,
)
from tallymart.sources.files import read_table


def customer_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same shop, linked through shared names."""
    log = read_table(spark, data_dir, "transaction_log")
    return accounts.account_groups(log, read_table(spark, data_dir, "customer_catalog"))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for product pairs that share at least three invoices."""
    return baskets.pair_affinity(read_table(spark, data_dir, "transaction_log"))


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 10
) -> DataFrame:
    """Find frequent itemsets of two or more products invoiced together."""
    return baskets.frequent_itemsets(
        read_table(spark, data_dir, "transaction_log"), min_baskets
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return centrality.copurchase_rank(read_table(spark, data_dir, "transaction_log"))


def forecast_product_demand(
    spark: SparkSession, data_dir: str, first_week: date = date(2024, 12, 30)
) -> DataFrame:
    """Forecast four weeks of demand per product, alongside a baseline and actuals."""
    return demand.forecast_demand(
        read_table(spark, data_dir, "transaction_log"), first_week
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand."""
    return demand.price_elasticity(read_table(spark, data_dir, "transaction_log"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchasing behaviour."""
    return segments.customer_segments(read_table(spark, data_dir, "transaction_log"))


def predict_customer_lapse(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 10, 31),
    horizon_end: date = date(2025, 1, 31),
) -> DataFrame:
    """Predict each customer's probability of lapsing after the cutoff, with the actual outcome."""
    return lapse.predict_lapse(
        read_table(spark, data_dir, "transaction_log"), cutoff, horizon_end
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 31)
) -> DataFrame:
    """Recommend five products per customer that they had not purchased by the cutoff."""
    return recommend.recommend_products(
        read_table(spark, data_dir, "transaction_log"), cutoff
    )
