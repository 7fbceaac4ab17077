"""Generators for small input tables with far more data quality issues than real data.

All data is synthetic, including the deliberately malformed messages. Values are sampled from
small pools to produce key collisions, ties and skew towards a single customer.
"""

import random
from datetime import date, datetime
from decimal import Decimal

from tallymart.schemas import INPUT_TABLES, LINE_SCHEMA, SALES_TOPIC
from tallymart.sources.staging import EXPORT_NAMES
from tests.tables import message, record

_MICROS_PER_MINUTE = 60_000_000
# The last two sort differently by code point and by UTF-16 code unit.
_EDGE_CASE_STRINGS = ["", " ", "～", "\U0001f6d2"]
_MONEY = [
    *map(Decimal, ("0", "0.01", "90", "100", "110", "110.01", "-35.5", "16777217"))
]
_WEIGHTS = [*map(Decimal, ("0", "0.001", "0.5", "24", "24", "-3"))]
# Cover DST transitions in the test session's time zone, the year boundary and pre-epoch values.
_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30, 0, 999),
    datetime(2024, 12, 29, 21, 0),
    datetime(2024, 12, 31, 20, 59, 59, 999_999),
    datetime(2024, 12, 31, 21, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
]
_VALUE_POOLS = {
    "customer_name": ["Alpha"] * 6
    + [" alpha ", "Beta", "Éclair", "éclair", 'A "q" \\ \n', ""],
    "crm": ["C1"] * 8 + ["C2", "C3", "c1", "C1 ", *_EDGE_CASE_STRINGS],
    "credit_limit": [Decimal(200)] * 6 + _MONEY,
    "location": ["North"] * 8 + ["South", "north", ""],
    "invoice_number": ["INV00001"] * 4
    + [
        "1",
        "INV00002",
        "INV00007",
        "007",
        "INV99999",
        "INV100000",
        "INV0",
        f"INV{4 * 10**18}",
    ]
    + ["inv00012", "INV-12", "INV12\n", "INV", "", "INV٣", "9223372036854775808"],
    "order_date": [date(2024, 12, 30)] * 5
    + [date(2024, 12, 29), date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 28)]
    + [date(2024, 3, 10), date(2024, 10, 31), date(2021, 1, 1)]
    + [date(1969, 12, 31), date(2038, 1, 20)],
    "order_time": [
        0,
        30 * _MICROS_PER_MINUTE,
        60 * _MICROS_PER_MINUTE + 1,
        150 * _MICROS_PER_MINUTE,
        1440 * _MICROS_PER_MINUTE - 1,
    ]
    + [1440 * _MICROS_PER_MINUTE, -1],
    "product_name": ["Flour", "Rice\t", *_EDGE_CASE_STRINGS],
    "product_code": ["PA"] * 5 + ["PB"] * 3 + ["PC", "pa", *_EDGE_CASE_STRINGS],
    "quantity": [1, 1, 2, 2, 3, 5, 0, -4, 400, 2**31 - 1, -(2**31)],
    "weight": _WEIGHTS,
    "total_weight": _WEIGHTS,
    "price": _MONEY,
    "total_price": _MONEY,
    "ordered_at": _TIMESTAMPS,
}
_VALUE_POOLS |= {
    "paid_at": _TIMESTAMPS,
    "amount": _MONEY,
    "received_date": _VALUE_POOLS["order_date"],
    "unit_cost": _MONEY,
}
_STAGED_VALUE_POOLS = _VALUE_POOLS | {
    "invoice_number": [1, 2, 3, 7, 8, 9, 99_999, 100_000],
    "order_time": ["00:00:00", "23:59:59"],
    "total_amount": _MONEY,
    "total_quantity": _VALUE_POOLS["quantity"],
    "day": [1, 30],
    "week": [1, 53],
    "month": [1, 12],
    "year": [2024, 2025],
}
_NON_NULL_COLUMNS = {
    "staged_sales": ("invoice_number",),
    "staged_invoices": ("invoice_number",),
    "staged_logistics": ("invoice_number", "crm"),
}


def _random_row(rng, columns, pools=_VALUE_POOLS, non_null_columns=()):
    return {
        name: (
            rng.choice(pools[name])
            if name in non_null_columns or rng.random() > 0.06
            else None
        )
        for name in columns
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 4)
    return rng.sample(rows, len(rows))


def _random_change_event(rng):
    non_matching_sources = [("public", "Transactions"), (None, "transactions")]
    schema, table = rng.choice([("public", "transactions")] * 9 + non_matching_sources)
    source = {"schema": schema, "table": table, "lsn": rng.choice([None, *range(25)])}
    before = _random_row(rng, LINE_SCHEMA.names)
    after = before | _random_row(
        rng, rng.sample(LINE_SCHEMA.names, rng.choice([0, 1, 3]))
    )
    return {
        "ts_ms": rng.choice([None, -1, *range(1_735_000_000_000, 1_735_000_000_009)]),
        "op": rng.choice(["c", "c", "c", "r", "u", "u", "d", "C", "t", None]),
        "source": rng.choice([source] * 15 + [None]),
        "before": rng.choice([before] * 5 + [None]),
        "after": rng.choice([after] * 9 + [None, dict.fromkeys(LINE_SCHEMA.names)]),
    }


def _random_message_value(rng, row):
    mistyped_field = {
        rng.choice(LINE_SCHEMA.names): rng.choice(
            ["12", 12, 2.5, True, [1], {"crm": "C9"}]
        )
    }
    edge_case_payloads = [
        None,
        b"",
        b"42",
        b"\xff\xfe",
        message(row)[:-9],
        message(row) + b" x",
        b"[" + message(row) + b"]",
        b" " + message(row),
        message({"after": row, "CRM": "C8", "order_number": 7}),
        *[message(row | mistyped_field)] * 4,
    ]
    return rng.choice(edge_case_payloads) if rng.random() < 0.2 else message(row)


def _random_topic_records(rng, rows):
    values = _add_duplicates(rng, [_random_message_value(rng, row) for row in rows])
    offsets = rng.sample(range(2 * len(values)), len(values))
    return [
        record(
            offset,
            value,
            msg_partition=rng.choice([0, 0, 1, 5]),
            topic=rng.choice([SALES_TOPIC] * 20 + [f"{SALES_TOPIC}_test"]),
            msg_timestamp=rng.choice(_TIMESTAMPS),
            msg_key=rng.choice([None, None, b"", b"k", b"\xc3"]),
        )
        for offset, value in zip(offsets, values, strict=True)
    ]


def generate_edge_case_tables(seed=0):
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    lines = _add_duplicates(
        rng, [_random_row(rng, LINE_SCHEMA.names) for _ in range(900)]
    )
    events = _add_duplicates(rng, [_random_change_event(rng) for _ in range(300)])
    order_columns = INPUT_TABLES["order_lines"].names[1:]
    orders = [
        {"order_key": rng.randrange(-5, 40)} | _random_row(rng, order_columns)
        for _ in range(120)
    ]
    sequence_numbers = rng.sample(range(10**6), len(lines))
    tables = {
        "transaction_log": [
            {"line_seq": n} | row
            for n, row in zip(sequence_numbers, lines, strict=True)
        ],
        "change_events": events,
        "topic_records": _random_topic_records(
            rng, lines[:400] + [e["after"] for e in events if e["after"]]
        ),
        "order_lines": _add_duplicates(rng, orders),
    }
    for name in ("product_catalog", "customer_catalog"):
        columns = INPUT_TABLES[name].names[1:]
        tables[name] = [
            {"entry_no": n} | _random_row(rng, columns)
            for n in rng.sample(range(99), 14)
        ]
    for table, name in EXPORT_NAMES.items():
        non_null_columns, row_count = (
            _NON_NULL_COLUMNS.get(name, table.keys),
            5 * len(table.keys) ** 2,
        )
        rows = [
            _random_row(rng, table.columns, _STAGED_VALUE_POOLS, non_null_columns)
            for _ in range(row_count)
        ]
        tables[name] = list(
            {tuple(row[key] for key in table.keys): row for row in rows}.values()
        )
    for name, row_count in [("payments", 300), ("stock_receipts", 150)]:
        key, *columns = INPUT_TABLES[name].names
        tables[name] = [
            {key: n} | _random_row(rng, columns)
            for n in rng.sample(range(9999), row_count)
        ]
    tables["payments"] = _add_duplicates(rng, tables["payments"])
    return tables
