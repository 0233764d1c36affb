"""Tests for decoding JSON messages and CSV lines. The malformed payloads and lines are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.rows import at, frame, values
from tillstream.plans.models import SEED_COLUMNS
from tillstream.sources.brokers import KafkaBroker, from_kafka_records
from tillstream.sources.seeds import parse_lines, read_lines
from tillstream.sources.topics import ORDERS, SALES, decode


def decode_payloads(spark, payloads, *columns, topic=SALES):
    messages_df = frame(spark, "place int, payload binary", enumerate(payloads))
    return [row[1:] for row in values(decode(messages_df, topic), "place", *columns)]


def assert_field_parses(spark, json_key, column, expected, topic=SALES):
    """Assert that each JSON literal in `expected` parses to its value or null without affecting the next field."""
    payloads = [
        f'{{"{json_key}": {text}, "{topic.id_column}": "a"}}'.encode()
        for text in expected
    ]
    rows = decode_payloads(
        spark, payloads, column, topic.id_column, "defect", topic=topic
    )
    expected_rows = {
        text: (value, "a", "bad_field" if value is None else None)
        for text, value in expected.items()
    }
    assert dict(zip(expected, rows)) == expected_rows


def test_amounts_round_half_up_without_float_conversion(spark):
    valid = {
        "44.99": "44.99",
        "362.98999999999995": "362.99",
        "2.675": "2.68",
        "-0.125": "-0.13",
        "0.12499999999999999999999": "0.12",
        "7": "7.00",
        "1.5e2": "150.00",
        "1e-9": "0.00",
        '"7.505"': "7.51",
        "99999999.994": "99999999.99",
    }
    invalid = [
        "99999999.995",
        "1e400",
        '"1,000.5"',
        '"NaN"',
        '""',
        '"\\"1\\""',
        "true",
        "[1]",
        '{"amount": 1}',
    ]
    expected = {
        **{text: Decimal(value) for text, value in valid.items()},
        **dict.fromkeys(invalid),
    }
    assert_field_parses(spark, "amount", "amount", expected)


def test_integers_must_be_json_integers_in_range(spark):
    invalid = dict.fromkeys(
        [
            "3.5",
            "3.0",
            "1e2",
            '"3"',
            '""',
            "true",
            "[3]",
            '{"sale_id": "b"}',
            str(2**63),
        ]
    )
    assert_field_parses(
        spark, "user_id", "user_id", {"-1": -1, str(2**63 - 1): 2**63 - 1, **invalid}
    )
    assert_field_parses(
        spark,
        "quantity",
        "quantity",
        {"2147483647": 2**31 - 1, "2147483648": None},
        ORDERS,
    )


def test_timestamps_respect_timezone_offsets_and_default_to_utc(spark):
    expected = {
        '"2026-04-13T09:16:57.260113+00:00"': at("09:16:57.260113"),
        '"2026-04-13T11:16:57+02:00"': at("09:16:57"),
        '"2026-04-13T03:46:57-0530"': at("09:16:57"),
        '"2026-04-13T09:16:57.5Z"': at("09:16:57.500"),
        '"2026-04-13T09:16:57"': at("09:16:57"),
        '"2026-04-13T10:16+01:00"': at("09:16"),
        # This time falls in a DST gap in the time zone that the tests run in.
        '"2026-03-08T02:30:00"': at("2026-03-08 02:30"),
        **dict.fromkeys(
            [
                '"2026"',
                '"2026-04-13"',
                '"2026-02-30T00:00:00"',
                '"13/04/2026 09:16"',
                '"now"',
                '""',
            ]
        ),
    }
    assert_field_parses(spark, "timestamp", "event_ts", expected)


def test_empty_and_malformed_payloads_decode_to_nulls(spark):
    truncated = b'{"sale_id": "a", "user_id": 1'
    malformed = [
        truncated,
        b"not json",
        b" ",
        b"null",
        b"5",
        b'[{"sale_id": "a"}]',
        b"{'sale_id': 'a'}",
    ]
    malformed += [
        b'{"sale_id": "a",}',
        b'{"sale_id": "a", "amount": NaN}',
        b'{"sale_id": "\xff"}',
    ]
    rows = decode_payloads(spark, [None, b"", *malformed], "defect", *SALES.columns)
    assert rows == [
        (defect, *[None] * 5)
        for defect in ["empty"] * 2 + ["malformed"] * len(malformed)
    ]


def test_json_keys_match_exactly_and_strings_are_preserved(spark):
    payloads = [
        b'{"extra": {"user_id": 1}, "sale_id": " A\\u00e9 "}',
        b'{"sale_id": "", "user_id": null}',
        b'{"Sale_Id": "a", "user_id": 2}',
        b'{"user_id": "x"}',
    ]
    assert decode_payloads(spark, payloads, "sale_id", "user_id", "defect") == [
        (" Aé ", None, None),
        ("", None, None),
        (None, 2, "no_id"),
        (None, None, "bad_field"),
    ]


def test_converts_kafka_records_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = frame(
        spark, schema, [(None, b'{"sale_id": "a"}', "sales", 2, 2**40, at("10:00"))]
    )
    events_df = decode(from_kafka_records(records_df), SALES)
    columns = "sale_id", "kafka_topic", "kafka_partition", "kafka_offset", "broker_ts"
    assert values(events_df, *columns) == [("a", "sales", 2, 2**40, at("10:00"))]


def test_kafka_options_subscribe_to_topic_and_accept_overrides():
    options = KafkaBroker(
        "broker.example:9092", {"maxRecordsPerPartition": "9"}
    ).source_options(ORDERS, "latest")
    assert options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "orders",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "9",
    }


def test_csv_lines_are_validated_against_schema(spark):
    valid = {
        "1,2,2020-01-01": (1, 2, date(2020, 1, 1)),
        '"+1","-02","2020-02-29"': (1, -2, date(2020, 2, 29)),
        ',"",': (None, None, None),
    }
    invalid = [
        "1,2",
        "1,2,2020-01-01,",
        " 1,2,2020-01-01",
        "1.0,2,2020-01-01",
        "1,2,2021-02-29",
        "1,2,2020-1-1",
        " ",
    ]
    invalid += [
        f"{2**63},2,2020-01-01",
        '"1,2,2020-01-01',
        '"1,5",2,2020-01-01',
        "٣,2,2020-01-01",
        "1,2,2020-01-01\n",
    ]
    lines_df = frame(
        spark,
        "line_no bigint, line string",
        enumerate([*valid, "", "id,item_id,event_date", *invalid]),
    )
    parsed = {
        row[0]: row[1:]
        for row in values(parse_lines(lines_df, SEED_COLUMNS).drop("line_no"))
    }
    assert parsed == {
        **{line: (*fields, True) for line, fields in valid.items()},
        **dict.fromkeys(invalid, (None, None, None, False)),
    }


def test_csv_reader_accepts_lf_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "seed.csv").write_bytes(
        b"id,item_id,event_date\r\n1,2,2020-01-01\r\n3,4,2020-01-02\n"
    )
    parsed_df = parse_lines(read_lines(spark, str(tmp_path / "seed.csv")), SEED_COLUMNS)
    assert values(parsed_df, "id", "is_good") == [(1, True), (3, True)]
