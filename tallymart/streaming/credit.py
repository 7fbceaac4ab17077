"""Emit one alert per customer and month when the running total first exceeds the credit limit.

An out-of-order line can move or retract an alert, so all purchases are persisted. For each
affected customer and month, a batch re-evaluates only the purchases at or after its own
earliest line; usually these are just the batch's own rows.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, IntegerType, LongType, StringType

from tallymart.functions.amounts import money_sum
from tallymart.functions.clock import (
    epoch_micros,
    from_epoch_micros,
    month_key,
    month_start,
)
from tallymart.operators.keyed import latest_by_key
from tallymart.operators.ordered import group_sum, ordered_scan, sum_before
from tallymart.operators.skew import lookup_join
from tallymart.runtime.caching import cached
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import (
    ARRIVAL_SCHEMA,
    MONEY,
    MONEY_TOTAL,
    build_schema,
    get_column_types,
)
from tallymart.sources.batch_table import BatchTable
from tallymart.streaming.sales_lines import foreach_accepted_batch

_ACCOUNT_SCHEMA = build_schema(
    crm=StringType(), month_start=DateType(), order_month=IntegerType()
)
_PURCHASE_SCHEMA = build_schema(
    **get_column_types(_ACCOUNT_SCHEMA),
    **get_column_types(ARRIVAL_SCHEMA),
    invoice_number=LongType(),
    credit_limit=MONEY,
    total_price=MONEY,
)
_BREACH_SCHEMA = build_schema(
    **get_column_types(ARRIVAL_SCHEMA),
    invoice_number=LongType(),
    credit_limit=MONEY,
    running_amount=MONEY_TOTAL,
)
_CREDIT_STATUS_SCHEMA = build_schema(
    **get_column_types(_ACCOUNT_SCHEMA),
    revision=LongType(),
    total=MONEY_TOTAL,
    breach=_BREACH_SCHEMA,
)


def _find_reopened_accounts(new_purchases: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each batch account's recompute start (``since``), new total and any earlier breach."""
    batch_totals = new_purchases.groupBy(*_ACCOUNT_SCHEMA.names).agg(
        F.min("msg_timestamp").alias("since"), money_sum("total_price").alias("added")
    )
    return batch_totals.join(statuses, _ACCOUNT_SCHEMA.names, "left").select(
        *_ACCOUNT_SCHEMA.names,
        "since",
        (zeroifnull("total") + col("added")).alias("total"),
        when(col("breach.msg_timestamp") < col("since"), col("breach")).alias(
            "settled"
        ),
    )


def _evaluate_credit_limits(purchases: DataFrame) -> DataFrame:
    """Compute each account's total and first breach from its purchases at or after ``since``."""
    amount = zeroifnull("total_price")
    with_sums = ordered_scan(
        purchases,
        by=_ACCOUNT_SCHEMA.names,
        order_by=ARRIVAL_SCHEMA.names,
        earlier=sum_before(amount),
        open_amount=group_sum(amount),
    )
    running_total = col("total") - col("open_amount") + col("earlier") + amount
    breach = when(
        col("running_amount") > col("credit_limit"), struct(*_BREACH_SCHEMA.names)
    )
    return (
        with_sums.withColumn("running_amount", running_total.cast(MONEY_TOTAL))
        .groupBy(*_ACCOUNT_SCHEMA.names, "total")
        .agg(F.min(coalesce("settled", breach)).alias("breach"))
    )


def maintain_credit_alerts(records: DataFrame, path: str, run: StreamRun) -> DataFrame:
    """Incrementally update the credit alerts table and return the current alerts."""
    spark = records.sparkSession
    partition_cols = ["order_month"]
    purchases_table = BatchTable(
        spark, f"{path}/purchases", _PURCHASE_SCHEMA, partition_by=partition_cols
    )
    get_latest_status = partial(
        latest_by_key, keys=_ACCOUNT_SCHEMA.names, order_by=["revision"]
    )
    status_table = BatchTable(
        spark,
        f"{path}/alerts",
        _CREDIT_STATUS_SCHEMA,
        get_latest_status,
        partition_cols,
    )

    def update_alerts(lines: DataFrame, batch_id: int) -> None:
        order_date = col("order_date")
        msg_timestamp = col("msg_timestamp")
        month_cols = {
            "month_start": month_start(order_date),
            "order_month": month_key(order_date),
        }
        purchases_table.append(lines.withColumns(month_cols), batch_id)
        new_purchases = purchases_table.batch_rows(batch_id)
        earliest_micros = new_purchases.agg(epoch_micros(F.min(msg_timestamp))).first()[
            0
        ]
        if earliest_micros is None:
            return
        recent = purchases_table.read_near(new_purchases).filter(
            msg_timestamp >= from_epoch_micros(lit(earliest_micros))
        )
        accounts = _find_reopened_accounts(
            new_purchases, status_table.read_near(new_purchases)
        )
        to_evaluate = lookup_join(
            recent, accounts, _ACCOUNT_SCHEMA.names, "inner"
        ).filter(msg_timestamp >= col("since"))
        with cached(to_evaluate):
            status_table.append(
                _evaluate_credit_limits(to_evaluate).withColumn(
                    "revision", lit(batch_id)
                ),
                batch_id,
            )

    foreach_accepted_batch(records, run, update_alerts)
    alerts = status_table.read().filter(isnotnull("breach"))
    return alerts.select("crm", "month_start", "breach.*").drop("msg_timestamp")
