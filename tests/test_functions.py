"""Boundary tests for the invoice number, date and time column functions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, struct

from tallymart.functions import clock, labels


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, set_conf):
    """Assert that a column function maps each key of ``cases`` to its value."""
    set_conf("spark.sql.ansi.enabled", request.param)

    def assert_cases(column_fn, data_type, cases):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", column_fn(col("value"))).collect()) == cases

    return assert_cases


def test_format_invoice_number_pads_without_truncating(check):
    cases = {1: "INV00001", 99_999: "INV99999", 100_000: "INV100000", None: None}
    check(labels.format_invoice_number, "bigint", cases)


def test_decode_invoice_number_requires_full_match(check):
    valid = {"INV00012": 12, "17": 17, "0" * 40 + "5": 5, f"INV{2**63 - 1}": 2**63 - 1}
    malformed = [
        "X",
        "",
        "INV",
        "inv1",
        "INV-1",
        "+1",
        " 1",
        "1 ",
        "1\n",
        "INVINV1",
        "1INV2",
        "1.0",
    ]
    invalid = dict.fromkeys([*malformed, "٣", str(2**63), None])
    check(labels.decode_invoice_number, "string", valid | invalid)


def test_decodes_dates_before_1970_and_after_2038(check):
    cases = {
        -1: date(1969, 12, 31),
        19_702: date(2023, 12, 11),
        24_856: date(2038, 1, 20),
    }
    check(clock.decode_order_date, "int", cases)


def test_decode_order_time_truncates_to_seconds_and_nulls_out_of_range_values(check):
    valid = {0: "00:00:00", 36_000_123_456: "10:00:00", 86_399_999_999: "23:59:59"}
    invalid = dict.fromkeys([86_400_000_000, -1, 2**63 - 1, None])
    check(clock.decode_order_time, "bigint", valid | invalid)


def test_calendar_parts_use_iso_week_and_calendar_year(check):
    def to_calendar_struct(date_col):
        return struct(*clock.calendar_parts(date_col).values())

    cases = {date(2021, 1, 1): (1, 53, 1, 2021), date(2024, 12, 30): (30, 1, 12, 2024)}
    check(to_calendar_struct, "date", cases)


def test_utc_to_local_crosses_midnight_and_ignores_session_time_zone(check):
    def to_local_date_and_time(utc_ts):
        local_ts = clock.utc_to_local(utc_ts)
        return struct(local_ts.cast("date"), clock.time_of_day(local_ts))

    cases = {
        datetime(2023, 12, 31, 21, 30): (date(2024, 1, 1), 1_800_000_000),
        datetime(2024, 3, 9, 23, 30, 0, 7): (date(2024, 3, 10), 9_000_000_007),
    }
    check(to_local_date_and_time, "timestamp_ntz", cases)


def test_epoch_millis_rounds_down(check):
    cases = {
        datetime(1970, 1, 1, 0, 0, 0, 1999): 1,
        datetime(1969, 12, 31, 23, 59, 59, 999999): -1,
    }
    check(clock.epoch_millis, "timestamp_ntz", cases)
