"""Star schema definitions: seven keyed tables, their aggregations and their warehouse schemas.

Four tables hold totals and three hold the latest attributes per key. Both types can be merged
from partial aggregates, so batch backfills and streaming share the same definitions.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallymart.functions.clock import epoch_micros
from tallymart.functions.nulls import all_not_null
from tallymart.operators.conform import KEY, REQUIRED, conform_to_schema
from tallymart.operators.keyed import latest_by_key
from tallymart.operators.messages import with_calendar, with_invoice_numbers
from tallymart.schemas import (
    ARRIVAL_SCHEMA,
    MONEY,
    MONEY_TOTAL,
    SENT_AS,
    WEIGHT,
    WEIGHT_TOTAL,
    build_schema,
    get_column_types,
)

# Lines with a null in any of these columns are excluded from the star tables.
LINE_KEYS = ("invoice_number", "product_code", "order_date", "crm", "location")
TOTAL_COLUMNS = ("total_amount", "total_weight", "total_quantity")

# Metadata columns of the attribute tables: the arrival position of each row's source line.
WRITE_POSITION_SCHEMA = build_schema(
    written_micros=LongType(),
    written_partition=IntegerType(),
    written_offset=LongType(),
)

# The warehouse reserves these invoice columns for payments; the load leaves them null.
PAYMENT_COLUMNS = ("payment_received", "balance")
_OPTIONAL_COLUMNS = ("order_time", *PAYMENT_COLUMNS)

_COLUMNS = build_schema(
    table_name=StringType(),
    invoice_number=LongType(),
    product_code=StringType(),
    order_date=DateType(),
    crm=StringType(),
    location=StringType(),
    total_amount=MONEY_TOTAL,
    total_weight=WEIGHT_TOTAL,
    total_quantity=LongType(),
    payment_received=MONEY_TOTAL,
    balance=MONEY_TOTAL,
    customer_name=StringType(),
    credit_limit=MONEY,
    product_name=StringType(),
    weight=WEIGHT,
    order_time=StringType(),
    day=IntegerType(),
    week=IntegerType(),
    month=IntegerType(),
    year=IntegerType(),
)
_WAREHOUSE_TYPES = {IntegerType: LongType(), DecimalType: DoubleType()}

# Combined schemas of all seven tables. Staging uses exact types; the warehouse uses 64-bit types.
STAGING_ROW_SCHEMA = StructType(
    [field for field in _COLUMNS if field.name not in PAYMENT_COLUMNS]
)
WAREHOUSE_ROW_SCHEMA = build_schema(
    **{
        name: _WAREHOUSE_TYPES.get(type(dtype), dtype)
        for name, dtype in get_column_types(_COLUMNS).items()
    }
)


@dataclass(frozen=True, eq=False, kw_only=True)
class StarTable(ABC):
    """Base class for a star schema table. ``name`` is its staging table name."""

    name: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    warehouse_name: str
    warehouse_columns: tuple[str, ...]

    @abstractmethod
    def summarise(self, lines: DataFrame) -> DataFrame:
        """Aggregate accepted lines into one staging row per key."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge staging rows from multiple batches into one row per key."""

    @property
    def columns(self) -> tuple[str, ...]:
        """The staging column names, excluding metadata columns."""
        return self.keys + self.values

    @cached_property
    def staging_schema(self) -> StructType:
        """The staging schema, with key columns flagged in the field metadata."""
        types = get_column_types(STAGING_ROW_SCHEMA)
        return StructType(
            [
                StructField(c, types[c], metadata={KEY: c in self.keys})
                for c in self.columns
            ]
        )

    @cached_property
    def warehouse_schema(self) -> StructType:
        """The schema in warehouse column order, with required columns marked non-nullable."""
        types = get_column_types(WAREHOUSE_ROW_SCHEMA)
        optional = _OPTIONAL_COLUMNS
        return StructType(
            [
                StructField(c, types[c], c in optional, {REQUIRED: c not in optional})
                for c in self.warehouse_columns
            ]
        )

    def of(self, lines: DataFrame) -> DataFrame:
        """Build this table from accepted lines, excluding metadata columns."""
        return self.summarise(lines).select(*self.columns)

    def for_warehouse(self, staged: DataFrame) -> DataFrame:
        """Conform staged rows to the warehouse schema, setting any payment columns to null."""
        null_payments = {name: lit(None) for name in PAYMENT_COLUMNS}
        return conform_to_schema(
            staged.withColumns(null_payments), self.warehouse_schema
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class TotalsTable(StarTable):
    """A table of exact sums per key. ``summed`` lists the source column for each value column."""

    summed: tuple[str, ...]

    def summarise(self, lines: DataFrame) -> DataFrame:
        return self._add_up(lines, self.summed)

    def merge(self, df: DataFrame) -> DataFrame:
        return self._add_up(df, self.values)

    def _add_up(self, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        totals = [
            F.sum(source_col)
            .cast(STAGING_ROW_SCHEMA[target_col].dataType)
            .alias(target_col)
            for source_col, target_col in zip(columns, self.values, strict=True)
        ]
        return df.groupBy(*self.keys).agg(*totals)


class LatestTable(StarTable):
    """A table holding the attributes from the latest line for each key."""

    def summarise(self, lines: DataFrame) -> DataFrame:
        return self.merge(lines)

    def merge(self, df: DataFrame) -> DataFrame:
        return latest_by_key(
            df.select(*self.columns, *WRITE_POSITION_SCHEMA.names),
            self.keys,
            WRITE_POSITION_SCHEMA.names,
        )

    @cached_property
    def staging_schema(self) -> StructType:
        return StructType([*super().staging_schema, *WRITE_POSITION_SCHEMA])


class CalendarTable(LatestTable):
    """A ``LatestTable`` keyed by date, with calendar columns derived after deduplication."""

    def summarise(self, lines: DataFrame) -> DataFrame:
        order_times = lines.select(
            *self.keys, "order_time", *WRITE_POSITION_SCHEMA.names
        )
        return with_calendar(
            latest_by_key(order_times, self.keys, WRITE_POSITION_SCHEMA.names)
        )


SALES = TotalsTable(
    name="sales",
    keys=("invoice_number", "product_code", "order_date"),
    values=("total_amount", "total_weight"),
    summed=("total_price", "total_weight"),
    warehouse_name="sales_fact",
    warehouse_columns=(
        "invoice_number",
        "order_date",
        "product_code",
        "total_amount",
        "total_weight",
    ),
)
TIME = CalendarTable(
    name="time",
    keys=("order_date",),
    values=("order_time", "day", "week", "month", "year"),
    warehouse_name="time_dimension",
    warehouse_columns=("order_date", "day", "month", "order_time", "week", "year"),
)
CUSTOMER = LatestTable(
    name="customer",
    keys=("crm",),
    values=("customer_name", "credit_limit", "location"),
    warehouse_name="customer_dimension",
    warehouse_columns=("crm", "credit_limit", "customer_name", "location"),
)
INVOICES = TotalsTable(
    name="invoices",
    keys=("invoice_number", "order_date", "crm"),
    values=("total_amount",),
    summed=("total_price",),
    warehouse_name="invoice_dimension",
    warehouse_columns=(
        "invoice_number",
        "crm",
        "order_date",
        "total_amount",
        *PAYMENT_COLUMNS,
    ),
)
LOGISTICS = TotalsTable(
    name="logistics",
    keys=("invoice_number", "crm", "location"),
    values=("total_weight",),
    summed=("total_weight",),
    warehouse_name="logistics_dimension",
    warehouse_columns=("invoice_number", "crm", "location", "total_weight"),
)
PRODUCTS = LatestTable(
    name="products",
    keys=("product_code",),
    values=("product_name", "weight"),
    warehouse_name="product_dimension",
    warehouse_columns=("product_code", "product_name", "weight"),
)
INVENTORY = TotalsTable(
    name="inventory_track",
    keys=("product_code", "order_date"),
    values=("total_quantity",),
    summed=("quantity",),
    warehouse_name="inventory_track_dimension",
    warehouse_columns=("product_code", "order_date", "total_quantity"),
)

STAR_TABLES = (SALES, TIME, CUSTOMER, INVOICES, LOGISTICS, PRODUCTS, INVENTORY)
TOTALS_TABLES = tuple(table for table in STAR_TABLES if isinstance(table, TotalsTable))


def is_accepted() -> Column:
    """Return a predicate that is true when all ``LINE_KEYS`` of a decoded line are non-null."""
    return all_not_null(*LINE_KEYS)


def _with_write_position(df: DataFrame, *position: Column) -> DataFrame:
    return df.withColumns(
        {
            f.name: value.cast(f.dataType)
            for f, value in zip(WRITE_POSITION_SCHEMA, position, strict=True)
        }
    )


def accepted_messages(decoded: DataFrame) -> DataFrame:
    """Return decoded messages that have all keys, with write positions in arrival order.

    The producer-assigned position takes precedence when the broker has forwarded it.
    """
    position = struct(*ARRIVAL_SCHEMA.names)
    if SENT_AS in decoded.columns:
        position = coalesce(SENT_AS, position)
    sent_micros = epoch_micros(position["msg_timestamp"])
    return _with_write_position(
        decoded.filter(is_accepted()),
        sent_micros,
        position["msg_partition"],
        position["msg_offset"],
    )


def log_lines(log: DataFrame) -> DataFrame:
    """Add invoice numbers and write positions that sort in log order, before any message."""
    return _with_write_position(
        with_invoice_numbers(log), lit(None), lit(None), col("line_seq")
    )


def get_accepted_log_lines(log: DataFrame) -> DataFrame:
    """Return the ``log_lines`` that have all keys required for staging."""
    return log_lines(log).filter(is_accepted())


def mark_as_oldest(staged: DataFrame) -> DataFrame:
    """Set a null write position on imported rows so that any line supersedes them."""
    return _with_write_position(staged, lit(None), lit(None), lit(None))


def union_tables(tables: Mapping[str, DataFrame], schema: StructType) -> DataFrame:
    """Union tables under a common schema, recording each row's source in ``table_name``.

    Missing columns are filled with nulls.
    """
    tagged_dfs = (
        df.withColumn("table_name", lit(name)).to(schema) for name, df in tables.items()
    )
    return reduce(DataFrame.union, tagged_dfs)
