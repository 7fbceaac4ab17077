"""Tests for message decoding against a Python reference parser, and for encoding round trips.

All messages are synthetic, and most are deliberately malformed.
"""

import json
import random
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DecimalType, IntegerType, StringType

from tallymart.operators.messages import (
    decode_lines,
    encode_change_records,
    parse_transactions,
)
from tallymart.operators.star import accepted_messages
from tallymart.plans import queries
from tallymart.quality.topic import detect_schema_drift
from tallymart.schemas import (
    ARRIVAL_SCHEMA,
    LINE_SCHEMA,
    SALES_TOPIC,
    TOPIC_RECORD_SCHEMA,
    WIRE_LINE_SCHEMA,
)
from tallymart.sources.files import read_table
from tests.tables import (
    assert_rows,
    create_df,
    line,
    logged,
    message,
    record,
    collect_sorted_rows,
)

VALID_JSON_VALUES = [
    *(
        "null",
        "true",
        "[]",
        '["x",1]',
        '{"crm":"inner","crm":2}',
        '""',
        '"12"',
        '"1.5"',
        '" 7 "',
    ),
    *(r'"a\"b\\"', r'"\u00e9\n\/"', '"\U0001f6d2"', '"1,2]}"', '"NaN"'),
    *(
        "0",
        "12",
        "-12",
        "999999999",
        "2147483647",
        "2147483648",
        "-2147483648",
        str(2**63),
    ),
    *(
        "1.0",
        "2.5",
        "1.005",
        "-1.0005",
        "1.2E7",
        "1.2e+7",
        "1E2",
        "5E-3",
        "1.2000000000000002",
    ),
    *("9999999999999999.99", "9999999999999999.995", "999999999999999.999", "1" * 45),
    *(
        "1.23456789012345678E15",
        "1.00" + "4" + "9" * 45,
        "1e400",
        "1e-99999999",
        "0e400",
    ),
]
INVALID_JSON_VALUES = [
    *("NaN", "-Infinity", "01", "+1", "1.", ".5", "1e"),
    *("'x'", '"\t"', r'"\x"', r'"\u12"', "nul"),
]
INVALID_JSON_OBJECTS = [
    *(
        "",
        " ",
        "null",
        "42",
        '"x"',
        "[]",
        '[{"crm":"a"}]',
        '{"crm":"a"',
        '{"crm":"a",}',
        "{1:2}",
    ),
    *(
        '{"crm":"a"} x',
        '{"crm":"a"}{}',
        '{"crm":"a"},{}',
        '{"crm":"a"}]}',
        '\ufeff{"crm":"a"}',
    ),
    *(
        '{"crm":"a"},{"end":""}]}',
        '{"crm":"a"}],"x":[{}',
        '{"crm":"a","x":[1',
        '{"crm":["a',
    ),
]


def parse_json_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            payload.decode(), parse_float=Decimal, parse_constant=reject_constant
        )
    except (AttributeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_field(value, data_type):
    if isinstance(data_type, StringType):
        return str(value) if type(value) in (str, int) else None
    if isinstance(data_type, DecimalType):
        limit = 10 ** (data_type.precision - data_type.scale)
        if type(value) not in (int, Decimal) or not -limit < value < limit:
            return None
        rounded = Decimal(value).quantize(
            Decimal(10) ** -data_type.scale, ROUND_HALF_UP
        )
        return rounded if abs(rounded) < limit else None
    limit = 2**31 if isinstance(data_type, IntegerType) else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def create_records_df(spark, payloads):
    return create_df(
        spark,
        "topic_records",
        [record(offset, payload) for offset, payload in enumerate(payloads)],
    )


def assert_parsed_like_python(spark, payloads):
    parsed_df = parse_transactions(create_records_df(spark, payloads))
    rows = collect_sorted_rows(
        parsed_df.select("msg_value", "is_object", *WIRE_LINE_SCHEMA.names)
    )
    assert len(rows) == len(payloads)
    for payload, is_object, *fields in rows:
        json_object = parse_json_object(payload)
        assert is_object == (json_object is not None), payload
        expected = [
            parse_field((json_object or {}).get(f.name), f.dataType)
            for f in WIRE_LINE_SCHEMA
        ]
        assert fields == expected, payload


def test_parses_each_json_literal_in_each_field(spark):
    json_strings = [
        f'{{"location":"kept",{space}"{name}":{literal}}}'
        for name in WIRE_LINE_SCHEMA.names
        for literal in VALID_JSON_VALUES + INVALID_JSON_VALUES
        for space in ("", " ")
    ]
    assert_parsed_like_python(spark, [text.encode() for text in json_strings])


def test_parses_each_json_literal_in_standard_message(spark):
    payloads = [
        message(line(**{name: "?"})).replace(b'"?"', literal.encode())
        for name in LINE_SCHEMA.names
        for literal in VALID_JSON_VALUES + INVALID_JSON_VALUES
    ]
    assert_parsed_like_python(spark, payloads)


def test_duplicate_json_key_uses_last_value_even_on_type_mismatch(spark):
    key_pairs = [
        ("crm", "crm"),
        ("crm", r"\u0063rm"),
        ("price", "price"),
        ("quantity", "quantity"),
    ]
    json_strings = [
        f'{{"{key}":7,"{duplicate_key}":{literal}}}'
        for key, duplicate_key in key_pairs
        for literal in VALID_JSON_VALUES
    ]
    assert_parsed_like_python(spark, [text.encode() for text in json_strings])


def test_fields_are_null_unless_payload_is_single_json_object(spark):
    payloads = [text.encode() for text in INVALID_JSON_OBJECTS] + [
        None,
        b'{"crm":"\xff"}',
    ]
    assert not any(parse_json_object(payload) is not None for payload in payloads)
    assert_parsed_like_python(
        spark, [*payloads, b"{}", b' \n{ "crm" : "a" ,\t"price" : 1 }\r']
    )


def test_long_strings_are_not_truncated(spark):
    long_string = 'x"\\' * 200_000
    payload = message(line(customer_name=long_string))
    assert_parsed_like_python(
        spark, [payload, message(line(note=long_string)), payload[:400_000]]
    )


def test_fuzzed_messages_match_reference_parser(spark):
    rng, payloads = random.Random(1), []
    for _ in range(5_000):
        payload = bytearray(
            message(line(**rng.choice([{}, {"tags": [1, {"a": "b"}]}])))
        )
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(payload))
            noise = rng.choices(b'{}[]",: \\-.e019', k=rng.randint(0, 2))
            payload[index : index + rng.randint(0, 2)] = noise
        payloads.append(bytes(payload))
    assert_parsed_like_python(spark, payloads)


def test_schema_drift_reports_source_json_types(spark):
    type_names = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    payloads = [
        f'{{"a":0,"":{s},"end":1,"a":{s}}}'.encode()
        for s in VALID_JSON_VALUES + INVALID_JSON_VALUES
    ]
    payloads += [text.encode() for text in INVALID_JSON_OBJECTS]
    expected = Counter(
        (name, type_names.get(type(value), "number"))
        for payload in payloads
        for name, value in (parse_json_object(payload) or {}).items()
    )
    drift_df = detect_schema_drift(create_records_df(spark, payloads)).drop(
        "declared", "first_seen", "last_seen"
    )
    assert_rows(drift_df, [(*field, count) for field, count in expected.items()])


def test_filtering_on_keys_does_not_reparse_json(spark, small_dir, capsys):
    records_df = read_table(spark, small_dir, "topic_records")
    decode_lines(records_df).explain()
    unfiltered_parse_count = capsys.readouterr().out.count("from_json")
    accepted_messages(decode_lines(records_df)).explain()
    assert capsys.readouterr().out.count("from_json") == unfiltered_parse_count


def exact_decimals(scale):
    return st.integers(1 - 10**18, 10**18 - 1).map(
        lambda unscaled: Decimal(unscaled).scaleb(-scale)
    )


LINE_STRATEGY = st.builds(
    line,
    customer_name=st.none() | st.text(),
    invoice_number=st.none() | st.text(),
    order_date=st.none() | st.dates(),
    order_time=st.none() | st.integers(-(2**63), 2**63 - 1),
    quantity=st.none() | st.integers(-(2**31), 2**31 - 1),
    price=st.none() | exact_decimals(2),
    weight=st.none() | exact_decimals(3),
)


def to_wire_format(row):
    epoch_days = row["order_date"] and (row["order_date"] - date(1970, 1, 1)).days
    return {name: row[name] for name in LINE_SCHEMA.names} | {"order_date": epoch_days}


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(LINE_STRATEGY, min_size=20, max_size=40))
def test_encode_parse_round_trip_preserves_lines(spark, lines):
    records_df = encode_change_records(
        create_df(spark, "transaction_log", logged(lines))
    )
    parsed_df = (
        parse_transactions(records_df)
        .orderBy(*ARRIVAL_SCHEMA.names)
        .select(*LINE_SCHEMA.names)
    )
    assert records_df.columns == TOPIC_RECORD_SCHEMA.names
    assert parsed_df.toArrow().to_pylist() == [to_wire_format(row) for row in lines]


def test_replayed_log_is_encoded_as_standard_json(spark, odd_dir):
    log_by_seq = {
        row.line_seq: row
        for row in read_table(spark, odd_dir, "transaction_log").collect()
    }
    replayed = queries.encode_change_records(spark, odd_dir).collect()
    assert sorted(row.line_seq for row in replayed) == sorted(log_by_seq)
    for row in replayed:
        fields = {name: row[name] for name in LINE_SCHEMA.names}
        assert (
            parse_json_object(row.message.encode())
            == fields
            == to_wire_format(log_by_seq[row.line_seq])
        )
        assert row.topic == SALES_TOPIC
