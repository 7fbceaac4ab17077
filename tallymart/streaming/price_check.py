"""Validate incoming lines against the product catalog."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.types import IntegerType, LongType, StringType

from tallymart.operators.keyed import get_latest_entries
from tallymart.operators.skew import lookup_join
from tallymart.runtime.caching import cached
from tallymart.runtime.scratch import materialize
from tallymart.runtime.streams import StreamRun
from tallymart.schemas import MONEY, build_schema, get_column_types
from tallymart.sources.batch_table import BatchTable
from tallymart.sources.files import compact_partitions
from tallymart.streaming.sales_lines import foreach_accepted_batch

PRICE_TOLERANCE = Decimal("0.10")

_PRICED_LINE_SCHEMA = build_schema(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    invoice_number=LongType(),
    product_code=StringType(),
    price=MONEY,
)
_FINDING_SCHEMA = build_schema(
    **get_column_types(_PRICED_LINE_SCHEMA), list_price=MONEY, finding=StringType()
)


def get_current_prices(catalog: DataFrame) -> DataFrame:
    """Return the current list price of each product in the catalog."""
    prices = get_latest_entries(
        catalog.select("entry_no", "product_code", "price"), "product_code"
    )
    return prices.withColumnRenamed("price", "list_price").withColumn(
        "listed", lit(True)
    )


def find_price_violations(
    lines: DataFrame, prices: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Return lines with an unknown product, a missing price or a price outside the tolerance."""
    price_diff = F.abs(col("price") - col("list_price"))
    finding = (
        when(isnull("listed"), "unknown_product")
        .when(price_diff.isNull(), "no_price")
        .when(price_diff > F.abs("list_price") * lit(tolerance), "off_list")
    )
    checked = lookup_join(lines, prices, ["product_code"]).withColumn(
        "finding", finding
    )
    return checked.filter(isnotnull("finding"))


def check_prices(
    records: DataFrame,
    catalog: DataFrame,
    path: str,
    run: StreamRun,
    tolerance: Decimal = PRICE_TOLERANCE,
) -> DataFrame:
    """Append each finding once and return all findings. The catalog is read once per run."""
    prices = materialize(get_current_prices(catalog))
    table = BatchTable(records.sparkSession, path, _FINDING_SCHEMA)

    def check_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.select(*_PRICED_LINE_SCHEMA.names)) as lines:
            table.append(
                compact_partitions(find_price_violations(lines, prices, tolerance)),
                batch_id,
            )

    foreach_accepted_batch(records, run, check_batch)
    return table.read()
