"""Audit the change data capture (CDC) feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, when

from tallymart.functions.nulls import all_not_null
from tallymart.functions.text import concat_matching_names
from tallymart.operators.changes import (
    DELETE,
    UPDATE,
    has_new_row,
    is_from_tables,
    topic_name,
)
from tallymart.schemas import LINE_SCHEMA


def summarize_feed(events: DataFrame) -> DataFrame:
    """Summarize all events by topic, operation and outcome (published, or the drop reason)."""
    outcome = (
        when(isnull("op"), "tombstone")
        .when(~is_from_tables(), "excluded")
        .when(col("op") == DELETE, "delete")
        .when(has_new_row(), "published")
        .otherwise("unusable")
    )
    return events.groupBy(
        topic_name().alias("topic"), "op", outcome.alias("outcome")
    ).agg(
        count("*").alias("event_count"),
        count_distinct("source.lsn").alias("position_count"),
        F.min("source.lsn").alias("first_lsn"),
        F.max("source.lsn").alias("last_lsn"),
    )


def get_column_changes(events: DataFrame) -> DataFrame:
    """Return the column changes in each sales line update, deduplicating redelivered events."""
    updates = (
        events.filter(
            is_from_tables() & (col("op") == UPDATE) & all_not_null("before", "after")
        )
        .select("source.lsn", "before", "after")
        .distinct()
    )
    before, after = col("before"), col("after")
    change_flags = {
        name: ~before[name].eqNullSafe(after[name])
        for name in sorted(LINE_SCHEMA.names)
    }
    return updates.select(
        "lsn",
        "after.invoice_number",
        "after.product_code",
        concat_matching_names(change_flags).alias("changed_columns"),
        (after["quantity"].cast("bigint") - before["quantity"]).alias(
            "quantity_change"
        ),
        (after["total_price"] - before["total_price"]).alias("amount_change"),
    )
