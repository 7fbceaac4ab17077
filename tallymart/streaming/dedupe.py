"""Deduplicate messages, regardless of how often or how late duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, min_by, sha2, struct
from pyspark.sql.types import IntegerType, StringType

from tallymart.functions.clock import month_key
from tallymart.operators.messages import decode_lines, filter_sales_messages
from tallymart.runtime.caching import cached
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import (
    ARRIVAL_SCHEMA,
    DECODED_LINE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    build_schema,
    get_column_types,
)
from tallymart.sources.batch_table import BatchTable

DISTINCT_MESSAGE_SCHEMA = build_schema(
    value_sha256=StringType(),
    **get_column_types(TOPIC_RECORD_SCHEMA),
    **get_column_types(DECODED_LINE_SCHEMA),
    order_month=IntegerType(),
)


def append_new_rows(
    table: BatchTable, batch: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Append the rows of a deduplicated batch whose ``keys`` are not already in the table.

    Duplicates are detected against the output table, which avoids unbounded state store growth.
    The table's partition must be determined by the keys, so that duplicates share a partition
    and only the partitions present in the batch need to be scanned.
    """
    if not table.exists():
        table.append(batch, batch_id)
        return
    with cached(batch):
        # This join order lets Spark broadcast a small batch and avoid shuffling the existing rows.
        duplicates = table.read_near(batch).join(batch, list(keys), "left_semi")
        table.append(batch.join(duplicates, list(keys), "left_anti"), batch_id)


def _deduplicate_by_value(records: DataFrame) -> DataFrame:
    """Return the earliest-arriving record for each distinct message value."""
    first_record = min_by(
        struct(*TOPIC_RECORD_SCHEMA.names), struct(*ARRIVAL_SCHEMA.names)
    )
    by_value = records.groupBy(sha2("msg_value", 256).alias("value_sha256"))
    return by_value.agg(first_record.alias("first")).select("value_sha256", "first.*")


def deduplicate_messages(records: DataFrame, path: str, run: StreamRun) -> DataFrame:
    """Store one record and its decoded line per distinct sales message, and return the table.

    Records are duplicates if their values are byte-identical, even if they are malformed.
    """
    table = BatchTable(
        records.sparkSession,
        path,
        DISTINCT_MESSAGE_SCHEMA,
        partition_by=["order_month"],
    )

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = decode_lines(_deduplicate_by_value(batch))
        with_month = deduplicated.withColumn(
            "order_month", month_key(col("order_date"))
        )
        append_new_rows(
            table,
            with_month.select(*DISTINCT_MESSAGE_SCHEMA.names),
            ["value_sha256"],
            batch_id,
        )

    run.each_batch(
        filter_sales_messages(records).filter(isnotnull("msg_value")), deduplicate_batch
    )
    return table.read()
