"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from tallymart.functions.clock import utc_to_local, order_timestamp
from tallymart.functions.nulls import all_not_null
from tallymart.operators.ordered import ordered_scan, previous
from tallymart.operators.skew import lookup_join
from tallymart.runtime.scratch import materialize
from tallymart.schemas import MONEY_TOTAL


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Join each row to the latest ``history`` record for its key at or before ``time_col``.

    Timestamp ties are resolved by the highest ``tiebreak_col``; unmatched rows get nulls.
    Distinct (key, timestamp) lookups are unioned with the history, sorted and forward-filled,
    which takes one sort and avoids joining any row to its key's entire history.
    """
    join_keys = [*keys, time_col]
    value_cols = [name for name in history.columns if name not in join_keys]
    history_records = history.select(
        *join_keys,
        lit(False).alias("_asks"),
        tiebreak_col,
        struct(*value_cols).alias("_entry")
    )
    lookups = materialize(df.select(*join_keys).distinct()).withColumn(
        "_asks", lit(True)
    )
    timeline = history_records.unionByName(lookups, allowMissingColumns=True)
    forward_filled = ordered_scan(
        timeline.filter(all_not_null(*join_keys)),
        by=keys,
        order_by=[time_col, "_asks", tiebreak_col],
        _in_force=previous(col("_entry")),
    )
    as_of_values = forward_filled.filter("_asks").select(*join_keys, "_in_force.*")
    return lookup_join(df, materialize(as_of_values), join_keys)


def price_orders_as_of(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Price each order line at its product's last charged price as of the order time."""
    price_history = log.filter(isnotnull("price")).select(
        "product_code",
        order_timestamp(col("order_date"), col("order_time")).alias("local_at"),
        "price",
        col("line_seq").alias("price_seq"),
    )
    local_time_orders = orders.withColumn("local_at", utc_to_local(col("ordered_at")))
    priced = as_of_join(
        local_time_orders, price_history, ["product_code"], "local_at", "price_seq"
    )
    total = (col("quantity") * col("price")).cast(MONEY_TOTAL)
    return priced.select(
        *orders.columns, "price", "price_seq", total.alias("total_price")
    )
