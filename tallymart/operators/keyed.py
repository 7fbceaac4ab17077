"""Aggregations that return one row per key. Each can be reapplied to its own partial results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, without filling nulls from older rows.

    The remaining columns break ties, so the result is deterministic. Using an aggregate instead
    of a window lets each task pre-aggregate hot keys before the shuffle. Any ``aggregates`` are
    computed over all rows for the key in the same pass.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest = F.max(struct(*order_by, *value_cols)).alias("latest")
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(latest, *extra_aggs)
        .select(*keys, "latest.*", *aggregates)
    )


def sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each non-key column by key, preserving its type.

    Nulls are ignored; the sum is null if all values are null.
    """
    totals = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in rows.schema
        if field.name not in keys
    ]
    return rows.groupBy(*keys).agg(*totals)


def get_latest_entries(catalog: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a manually maintained catalog, keeping the latest entry per non-null key."""
    return latest_by_key(
        catalog.filter(isnotnull(key_col)), [key_col], ["entry_no"]
    ).drop("entry_no")
