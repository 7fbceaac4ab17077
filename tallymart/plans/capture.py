"""Order capture: add prices, numbers and dates to new order lines and append them to the log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymart.operators.orders import build_invoice_lines
from tallymart.sources.batch_table import STREAM_SERIES, delivery_series
from tallymart.sources.log import TransactionLog


@dataclass(frozen=True)
class Catalogs:
    """Manually maintained lookup tables used to enrich order lines."""

    customers: DataFrame
    products: DataFrame


def capture_orders(
    orders: DataFrame,
    catalogs: Catalogs,
    log: TransactionLog,
    batch_id: int | None = None,
    external_lines: DataFrame | None = None,
) -> DataFrame:
    """Append one invoice line per order line and return the lines as stored in the log.

    A batch must contain complete orders and no lines from an earlier batch's orders. It is
    identified by its streaming ``batch_id``, or by its content if none is given. Capture is
    idempotent: a rerun appends nothing and returns the same lines with the same numbers.
    Invoice numbering continues after the highest number in the log and ``external_lines``.
    """
    log.ensure()
    batch_key = (
        (0, delivery_series(orders)) if batch_id is None else (batch_id, STREAM_SERIES)
    )
    if not log.holds(*batch_key):
        last_number = log.last_number(external_lines)
        lines = build_invoice_lines(
            orders, catalogs.customers, catalogs.products, last_number
        )
        log.append(lines, *batch_key)
    return log.batch_lines(*batch_key)
