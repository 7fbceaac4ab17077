"""Entry points that run each data quality check on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.messages import filter_sales_messages
from tallymart.operators.skew import repartition_if_needed
from tallymart.operators.star import accepted_messages
from tallymart.quality import catalogs, feed, lines, numbering, sampling, staged, topic
from tallymart.schemas import LINE_SCHEMA
from tallymart.sources.files import read_table
from tallymart.sources.staging import EXPORT_NAMES, StagingExport
from tallymart.sources.topics import read_decoded_messages


def audit_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new order lines that would reach the warehouse with required values missing."""
    return catalogs.audit_order_lines(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "customer_catalog"),
        read_table(spark, data_dir, "product_catalog"),
    )


def customer_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose catalog entry does not match their latest sale."""
    log_df = read_table(spark, data_dir, "transaction_log")
    return catalogs.find_customer_catalog_drift(
        read_table(spark, data_dir, "customer_catalog"), log_df
    )


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of skipped invoice numbers."""
    return numbering.find_number_gaps(read_table(spark, data_dir, "transaction_log"))


def invoice_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice numbers used by multiple customers or on multiple dates."""
    return numbering.find_number_collisions(
        read_table(spark, data_dir, "transaction_log")
    )


def line_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log lines whose totals do not equal quantity times the unit value."""
    return lines.find_total_mismatches(read_table(spark, data_dir, "transaction_log"))


def profile_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log's business columns for nulls, cardinality, skew and string length."""
    return lines.profile_columns(
        read_table(spark, data_dir, "transaction_log"), LINE_SCHEMA.names
    )


def unusual_order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log lines with outlier quantities that are likely data entry errors."""
    return lines.find_quantity_outliers(read_table(spark, data_dir, "transaction_log"))


def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of invoices, stratified by location."""
    return sampling.sample_invoices_for_audit(
        read_table(spark, data_dir, "transaction_log")
    )


def cdc_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize published and dropped CDC events by topic and operation."""
    return feed.summarize_feed(read_table(spark, data_dir, "change_events"))


def cdc_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level changes made by each update to an invoice line."""
    return feed.get_column_changes(read_table(spark, data_dir, "change_events"))


def reconcile_log_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the log, counting matched, missing and extra lines per day."""
    log_df = read_table(spark, data_dir, "transaction_log")
    return topic.reconcile_with_log(log_df, read_decoded_messages(spark, data_dir))


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much late-arriving messages changed each day's sales."""
    return topic.compute_late_sales_restatement(
        accepted_messages(read_decoded_messages(spark, data_dir))
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the sales topic."""
    messages_df = filter_sales_messages(read_table(spark, data_dir, "topic_records"))
    return topic.detect_schema_drift(repartition_if_needed(messages_df, "msg_offset"))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, out-of-order timestamps, idle time and volume per topic partition."""
    return topic.compute_partition_health(read_table(spark, data_dir, "topic_records"))


def staging_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that violate the warehouse's NOT NULL constraints."""
    return staged.find_staging_violations(StagingExport(spark, data_dir), EXPORT_NAMES)


def staging_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged customer, product, date and invoice keys missing from their dimension."""
    return staged.find_orphan_keys(StagingExport(spark, data_dir), EXPORT_NAMES)


def reconcile_staged_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices whose amount or weight differs between the staging tables."""
    return staged.reconcile_totals(StagingExport(spark, data_dir))
