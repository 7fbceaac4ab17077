"""Consume the sales topic as micro-batches of decoded lines."""

from pyspark.sql import DataFrame

from tallymart.operators.messages import decode_lines, filter_sales_messages
from tallymart.operators.skew import repartition_if_needed
from tallymart.operators.star import accepted_messages
from tallymart.runtime.streams import BatchHandler, ReportHandler, StreamRun
from tallymart.schemas import SALES_TOPIC


def foreach_decoded_batch(
    records: DataFrame,
    run: StreamRun,
    handler: BatchHandler,
    topic: str = SALES_TOPIC,
    on_progress: ReportHandler | None = None,
) -> None:
    """Call ``handler`` on each batch of decoded, unvalidated sales messages."""

    def decode_batch(batch: DataFrame, batch_id: int) -> None:
        handler(decode_lines(repartition_if_needed(batch, "msg_offset")), batch_id)

    run.each_batch(
        filter_sales_messages(records, topic), decode_batch, report=on_progress
    )


def foreach_accepted_batch(
    records: DataFrame, run: StreamRun, handler: BatchHandler
) -> None:
    """Call ``handler`` on each batch, filtered to sales lines that have all star schema keys."""

    def filter_batch(decoded: DataFrame, batch_id: int) -> None:
        handler(accepted_messages(decoded), batch_id)

    foreach_decoded_batch(records, run, filter_batch)
