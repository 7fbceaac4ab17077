"""Central definitions of the names and schemas of all data mart inputs."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Source of the sales lines. Topics are named <server>.<schema>.<table>.
SOURCE_SERVER = "postgres"
SALES_SCHEMA = "public"
SALES_TABLE = "transactions"
SALES_TOPIC = "postgres.public.transactions"

# Order dates and times are local to this time zone; timestamps are UTC.
LOCAL_ZONE = "Africa/Nairobi"

MONEY = DecimalType(18, 2)
WEIGHT = DecimalType(18, 3)
MONEY_TOTAL = DecimalType(28, 2)
WEIGHT_TOTAL = DecimalType(28, 3)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types, in schema order."""
    return {field.name: field.dataType for field in schema}


# The business columns of an invoice line; order_time is microseconds since midnight.
LINE_SCHEMA = build_schema(
    customer_name=StringType(),
    crm=StringType(),
    credit_limit=MONEY,
    location=StringType(),
    invoice_number=StringType(),
    order_date=DateType(),
    order_time=LongType(),
    product_name=StringType(),
    product_code=StringType(),
    quantity=IntegerType(),
    weight=WEIGHT,
    total_weight=WEIGHT,
    price=MONEY,
    total_price=MONEY,
)

# An invoice line with its log sequence number: unique and increasing, but not consecutive.
LOGGED_LINE_SCHEMA = build_schema(line_seq=LongType(), **get_column_types(LINE_SCHEMA))

# The JSON wire format of an invoice line: order_date is encoded as days since 1970-01-01.
WIRE_LINE_SCHEMA = build_schema(
    order_number=StringType(),
    **get_column_types(LINE_SCHEMA) | {"order_date": IntegerType()}
)

# An invoice line decoded from a message: invoice_number is parsed from its string label.
DECODED_LINE_SCHEMA = build_schema(
    order_number=StringType(),
    **get_column_types(LINE_SCHEMA) | {"invoice_number": LongType()}
)

ORDER_LINE_SCHEMA = build_schema(
    order_key=LongType(),
    crm=StringType(),
    product_code=StringType(),
    quantity=IntegerType(),
    ordered_at=TimestampNTZType(),
)

CHANGE_EVENT_SCHEMA = build_schema(
    ts_ms=LongType(),
    op=StringType(),
    source=build_schema(schema=StringType(), table=StringType(), lsn=LongType()),
    before=LINE_SCHEMA,
    after=LINE_SCHEMA,
)

TOPIC_RECORD_SCHEMA = build_schema(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    topic=StringType(),
    msg_timestamp=TimestampNTZType(),
    timestamp_type=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

# Sort keys that order topic records by arrival, most significant first.
ARRIVAL_SCHEMA = build_schema(
    msg_timestamp=TimestampNTZType(), msg_partition=IntegerType(), msg_offset=LongType()
)

# Optional column on broker records, holding the producer's original ARRIVAL_SCHEMA values.
SENT_AS = "sent_as"

_STAGED_TYPES = get_column_types(LINE_SCHEMA) | {
    "invoice_number": LongType(),
    "order_time": StringType(),
    "total_amount": MONEY,
    **dict.fromkeys(("total_quantity", "day", "week", "month", "year"), IntegerType()),
}


def _build_catalog_schema(*columns: str) -> StructType:
    return build_schema(
        entry_no=LongType(), **{name: LINE_SCHEMA[name].dataType for name in columns}
    )


def _build_staged_schema(*columns: str) -> StructType:
    return build_schema(**{name: _STAGED_TYPES[name] for name in columns})


# Table schemas for a data folder. In catalogs, the highest entry_no per code is the current record.
INPUT_TABLES = {
    "product_catalog": _build_catalog_schema(
        "product_name", "product_code", "weight", "price"
    ),
    "customer_catalog": _build_catalog_schema(
        "customer_name", "crm", "location", "credit_limit"
    ),
    "order_lines": ORDER_LINE_SCHEMA,
    "transaction_log": LOGGED_LINE_SCHEMA,
    "change_events": CHANGE_EVENT_SCHEMA,
    "topic_records": TOPIC_RECORD_SCHEMA,
    "staged_sales": _build_staged_schema(
        "invoice_number", "product_code", "order_date", "total_amount", "total_weight"
    ),
    "staged_invoices": _build_staged_schema(
        "invoice_number", "order_date", "crm", "total_amount"
    ),
    "staged_logistics": _build_staged_schema(
        "invoice_number", "crm", "location", "total_weight"
    ),
    "staged_inventory": _build_staged_schema(
        "product_code", "order_date", "total_quantity"
    ),
    "staged_customers": _build_staged_schema(
        "crm", "customer_name", "credit_limit", "location"
    ),
    "staged_time": _build_staged_schema(
        "order_date", "order_time", "day", "week", "month", "year"
    ),
    "payments": build_schema(
        payment_id=LongType(),
        invoice_number=StringType(),
        crm=StringType(),
        paid_at=TimestampNTZType(),
        amount=MONEY,
    ),
    "stock_receipts": build_schema(
        receipt_id=LongType(),
        product_code=StringType(),
        received_date=DateType(),
        quantity=IntegerType(),
        unit_cost=MONEY,
    ),
}
