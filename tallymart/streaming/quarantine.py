"""Quarantine messages that cannot be loaded into the keyed tables, to avoid silent data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import StringType

from tallymart.functions.text import null_column_names
from tallymart.operators.star import LINE_KEYS, is_accepted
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
from tallymart.sources.files import compact_partitions
from tallymart.streaming.sales_lines import foreach_decoded_batch

# Rejected messages retain the full record so that they can be fixed and republished.
REJECTED_MESSAGE_SCHEMA = build_schema(
    **get_column_types(TOPIC_RECORD_SCHEMA),
    reason=StringType(),
    null_columns=StringType(),
)
ACCEPTED_LINE_SCHEMA = build_schema(
    **get_column_types(ARRIVAL_SCHEMA), **get_column_types(DECODED_LINE_SCHEMA)
)


def open_rejects_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the table of rejected messages at ``path``."""
    return BatchTable(spark, path, REJECTED_MESSAGE_SCHEMA)


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return messages missing any key, with a reason: ``empty``, ``malformed`` or ``null_key``."""
    reason = (
        when(col("is_object"), "null_key")
        .when(length("msg_value") > 0, "malformed")
        .otherwise("empty")
    )
    rejects = decoded.filter(~is_accepted()).select(
        *TOPIC_RECORD_SCHEMA.names,
        reason.alias("reason"),
        when(col("is_object"), null_column_names(LINE_KEYS)).alias("null_columns"),
    )
    return compact_partitions(rejects)


def quarantine(
    records: DataFrame, accepted_path: str, rejects_path: str, run: StreamRun
) -> tuple[DataFrame, DataFrame]:
    """Route each sales message to exactly one of two tables; return accepted lines and rejects."""
    accepted_table = BatchTable(
        records.sparkSession, accepted_path, ACCEPTED_LINE_SCHEMA
    )
    rejects_table = open_rejects_table(records.sparkSession, rejects_path)

    def route_batch(decoded: DataFrame, batch_id: int) -> None:
        with cached(clear_accepted_payloads(decoded)) as lines:
            rejects_table.append(get_rejected_messages(lines), batch_id)
            accepted_table.append(lines.filter(is_accepted()), batch_id)

    foreach_decoded_batch(records, run, route_batch)
    return accepted_table.read(), rejects_table.read()


def clear_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the raw payload of accepted messages, which would otherwise dominate cache size."""
    return decoded.withColumn("msg_value", when(~is_accepted(), col("msg_value")))
