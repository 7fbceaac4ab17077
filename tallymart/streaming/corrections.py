"""Tables maintained from CDC events, including updates and deletes that the sales topic lacks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.types import BinaryType, DateType, IntegerType, LongType, StringType

from tallymart.functions.amounts import money_sum, sum_or_zero
from tallymart.functions.clock import month_key
from tallymart.functions.nulls import all_not_null
from tallymart.operators.changes import row_images, select_tables
from tallymart.operators.keyed import latest_by_key, sum_by_key
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import MONEY, MONEY_TOTAL, build_schema
from tallymart.sources.batch_table import BatchTable
from tallymart.streaming.dedupe import append_new_rows

_LINE_KEY = ("invoice_number", "product_code")
# The highest LSN takes precedence, then upserts over deletes. Column values break remaining ties.
_PRECEDENCE = ("lsn", "sign", "order_date", "quantity", "total_price", "crm")
_LAST_ACTION_SCHEMA = build_schema(
    invoice_number=StringType(),
    product_code=StringType(),
    crm=StringType(),
    order_date=DateType(),
    quantity=IntegerType(),
    total_price=MONEY,
    lsn=LongType(),
    sign=IntegerType(),
)

_DAY_KEY = ("product_code", "order_date")
_POSTING_SCHEMA = build_schema(
    event_sha256=BinaryType(),
    sign=LongType(),
    product_code=StringType(),
    order_date=DateType(),
    quantity=IntegerType(),
    total_price=MONEY,
    order_month=IntegerType(),
)
_NET_SALES_SCHEMA = build_schema(
    product_code=StringType(),
    order_date=DateType(),
    net_lines=LongType(),
    net_quantity=LongType(),
    net_amount=MONEY_TOTAL,
)


def merge_lines(events_df: DataFrame, path: str, run: StreamRun) -> DataFrame:
    """Merge CDC events by invoice number and product code, and return the current invoice lines.

    Deletes are kept as tombstones so that an older, late-arriving insert cannot restore the row.
    """
    get_latest_changes = partial(latest_by_key, keys=_LINE_KEY, order_by=_PRECEDENCE)
    table = BatchTable(
        events_df.sparkSession, path, _LAST_ACTION_SCHEMA, get_latest_changes
    )
    changes_df = (
        row_images(select_tables(events_df))
        .select("image.*", "source.lsn", "sign")
        .select(*_LAST_ACTION_SCHEMA.names)
        .filter(all_not_null("lsn", *_LINE_KEY))
    )
    run.each_batch(
        changes_df,
        lambda batch_df, batch_id: table.append(get_latest_changes(batch_df), batch_id),
    )
    return (
        table.read()
        .filter(col("sign") > 0)
        .select(*_LAST_ACTION_SCHEMA.names)
        .drop("sign")
    )


def _build_postings(events_df: DataFrame) -> DataFrame:
    """Convert CDC events to signed ledger postings with a content hash for deduplication."""
    event_json = to_json(struct("op", "source.lsn", "before", "after"))
    hashed_df = select_tables(events_df).withColumn(
        "event_sha256", unhex(sha2(event_json, 256))
    )
    return (
        row_images(hashed_df)
        .select("event_sha256", "sign", "image.*")
        .filter(all_not_null(*_DAY_KEY))
        .withColumn("order_month", month_key(col("order_date")))
        .select(*_POSTING_SCHEMA.names)
    )


def maintain_net_sales(events_df: DataFrame, path: str, run: StreamRun) -> DataFrame:
    """Maintain and return daily sales totals per product, net of corrections.

    Postings are deduplicated against a ledger before they are added to the totals, so
    redelivered events are counted only once.
    """
    spark = events_df.sparkSession
    ledger = BatchTable(
        spark, f"{path}/postings", _POSTING_SCHEMA, partition_by=["order_month"]
    )
    totals = BatchTable(
        spark, f"{path}/totals", _NET_SALES_SCHEMA, partial(sum_by_key, keys=_DAY_KEY)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(ledger, batch_df.distinct(), ["event_sha256", "sign"], batch_id)
        new_postings_df = ledger.batch_rows(batch_id)
        sign = col("sign")
        net_sales_df = new_postings_df.groupBy(*_DAY_KEY).agg(
            F.sum(sign).alias("net_lines"),
            sum_or_zero(sign * col("quantity")).alias("net_quantity"),
            money_sum(sign * col("total_price")).alias("net_amount"),
        )
        totals.append(net_sales_df, batch_id)

    run.each_batch(_build_postings(events_df), process_batch)
    return totals.read()
