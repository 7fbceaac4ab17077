"""Tests for repairing rejected messages. All malformed messages are synthetic."""

import pytest

from tallymart.operators.star import CUSTOMER, INVENTORY
from tallymart.plans import queries
from tallymart.plans.mart import Mart
from tallymart.sources.batch_table import BatchTable
from tallymart.sources.files import table_path
from tests.tables import assert_rows, line, message, record, write_tables

ISO_DATE_LINE = line(order_date="2023-12-11")
REPAIR_CASES = [
    ({"op": "c", "after": line()}, "unwrapped"),
    (
        {"op": "u", "before": line(crm="C9"), "after": ISO_DATE_LINE, "crm": "C8"},
        "both",
    ),
    (ISO_DATE_LINE, "iso_date"),
    (ISO_DATE_LINE, "iso_date"),
    (ISO_DATE_LINE | {"op": "c", "after": "not an object"}, "iso_date"),
    ({"op": "d", "after": line()}, "unrepaired"),
    ({"op": "C", "after": line()}, "unrepaired"),
    ({"op": "r", "after": [line()]}, "unrepaired"),
    ({"op": "r", "after": message(line()).decode()}, "unrepaired"),
    ({"op": "c", "after": {"op": "c", "after": line()}}, "unrepaired"),
    (ISO_DATE_LINE | {"op": "c", "after": {}}, "unrepaired"),
    (ISO_DATE_LINE | {"crm": None}, "unrepaired"),
    *(
        (line(order_date=date_string), "unrepaired")
        for date_string in (
            "2023-02-29",
            "0000-01-01",
            "2023-1-05",
            "2023-12-11\n",
            "19702",
        )
    ),
    (message(ISO_DATE_LINE)[:-1], "unrepaired"),
    (None, "unrepaired"),
]


def test_repairs_only_cdc_envelopes_and_iso_dates(spark, home):
    payloads = [payload for payload, _ in REPAIR_CASES] + [line()]
    write_tables(
        home,
        topic_records=[
            record(offset, payload) for offset, payload in enumerate(payloads)
        ],
    )
    result_df = queries.repair_rejected_messages(spark, home)
    expected = [
        (
            offset,
            outcome,
            *([None] * 3 if outcome == "unrepaired" else ["C1", 4200, 6 * 4200]),
        )
        for offset, (_, outcome) in enumerate(REPAIR_CASES)
    ]
    actual_df = result_df.select(
        "msg_offset", "outcome", "crm", "total_price", "staged_amount"
    )
    assert_rows(actual_df, expected)


def test_interrupted_repair_stages_exactly_once_in_order_and_stream_resumes(
    spark, home, monkeypatch
):
    mart = Mart.at(spark, home, topic={"path": table_path(home, "topic_records")})
    original_append = BatchTable.append

    def fail_on_customers(table, *args):
        if table.path.endswith("/customer"):
            raise OSError("lost the disk")
        original_append(table, *args)

    payloads = [
        ISO_DATE_LINE | {"customer_name": "Old"},
        line(),
        line(crm="C2"),
        ISO_DATE_LINE | {"crm": "C2"},
    ]
    payloads[-1]["customer_name"] = "New"
    write_tables(
        home,
        topic_records=[
            record(offset, payload) for offset, payload in enumerate(payloads)
        ],
    )
    mart.stage()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchTable, "append", fail_on_customers)
        mart.repair()
    mart.staging.compact()
    write_tables(
        home,
        topic_records=[
            record(4, line(crm="C3")),
            record(5, ISO_DATE_LINE | {"crm": "C3"}),
        ],
    )
    mart.stage()
    assert mart.repair().count() == 3
    assert_rows(mart.staging.read(INVENTORY).select("total_quantity"), [(12,)])
    customers_df = mart.staging.read(CUSTOMER).select("crm", "customer_name")
    assert_rows(customers_df, [("C1", "Alpha"), ("C2", "New"), ("C3", "Alpha")])
