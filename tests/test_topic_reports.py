"""Tests for topic reports against hand-computed results. All messages are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.rows import at, make_exports, frame, values
from tillstream import tables
from tillstream.reports import queries
from tillstream.sources.topics import ORDERS, SALES
from tillstream.streaming.checks import start_price_check
from tillstream.streaming.monitor import await_queries


@pytest.fixture
def report(spark):
    """Return a function that runs a query on log messages given as (partition, offset, arrival time, payload)."""

    def run(query, *messages):
        rows = [
            (offset, partition, "logs", at(time), payload and payload.encode())
            for partition, offset, time, payload in messages
        ]
        return values(query(spark, make_exports(spark, log_messages=rows)))

    return run


def test_trigger_interval_includes_start_and_excludes_end(report):
    messages = (
        (0, 0, "10:00", "é"),
        (0, 1, "10:00:09.999999", None),
        (1, 0, "10:00:05", "x"),
        (1, 1, "10:00:10", None),
    )
    expected = [("logs", at("10:00"), 3, 3, 2), ("logs", at("10:00:10"), 1, 0, 1)]
    assert report(queries.trigger_row_counts, *messages) == expected


def test_offset_gaps_are_reported_only_between_messages_in_same_partition(report):
    messages = (
        (0, 5, "10:00", None),
        (0, 6, "10:01", None),
        (0, 10**9, "10:02", None),
        (1, 8, "10:03", None),
    )
    expected = [("logs", 0, 7, 10**9 - 1, 10**9 - 7, at("10:01"), at("10:02"))]
    assert report(queries.topic_offset_gaps, *messages) == expected


def test_schema_drift_checks_top_level_keys_of_valid_json_objects(report):
    payloads = (
        '{"user_id": "7", "Page": {"page": 1}}',
        '{"user_id": "8", "timestamp": null}',
        '{"cut": 1',
    )
    messages = (
        (0, offset, f"10:0{offset}", payload) for offset, payload in enumerate(payloads)
    )
    assert report(queries.payload_schema_drift, *messages) == [
        ("logs", "Page", "object", 1, at("10:00"), at("10:00"), False),
        ("logs", "timestamp", "null", 1, at("10:01"), at("10:01"), True),
        ("logs", "user_id", "string", 2, at("10:00"), at("10:01"), True),
    ]


def test_window_ending_at_watermark_drops_events_only_in_later_batches(report):
    timestamps = [
        ("12:00:00", "10:06"),
        ("12:00:09", "08:00"),
        ("12:00:10", "10:00:59"),
        ("12:00:10", "10:01"),
    ]
    messages = (
        (0, offset, arrival, f'{{"timestamp": "2026-04-13T{time}"}}')
        for offset, (arrival, time) in enumerate(timestamps)
    )
    expected = [
        (1, 4, 2, 2),
        (5, 4, 1, 1),
        (15, 4, 0, 0),
        (60, 4, 0, 0),
        (1440, 4, 0, 0),
    ]
    assert report(queries.watermark_delay_loss, *messages) == expected


def test_resends_count_as_changed_only_if_schema_field_differs(report):
    assert report(
        queries.topic_resend_profile,
        (0, 0, "10:00", '{"log_id": "same"}'),
        (1, 0, "10:01", '{"log_id": "same", "extra": 1}'),
        (0, 1, "10:00", '{"log_id": "changed"}'),
        (0, 2, "10:00", '{"log_id": "changed", "page": ""}'),
        (0, 3, "10:00", '{"log_id": "once"}'),
        (0, 4, "10:00", "{}"),
    ) == [("logs", 5, 3, 2, 1, 1, 60_000_000)]


def test_price_check_flags_one_cent_mismatch_but_ignores_float_error(
    spark, streams, feed
):
    amounts = 0.30000000000000004, 0.295, 0.305, None
    feed.send(
        SALES,
        *({"product_id": 1, "amount": amount} for amount in amounts),
        {"amount": 1},
    )
    feed.send(ORDERS, {"product_id": 2})
    prices_df = frame(
        spark, "product_id bigint, price decimal(10,2)", [(1, Decimal("0.30"))]
    )
    await_queries(start_price_check(streams, lambda: prices_df))
    findings = values(
        streams.table(tables.PRICE_FINDINGS).read(), "topic", "kafka_offset", "problem"
    )
    assert findings == [
        ("orders", 0, "unknown_product"),
        ("sales", 2, "wrong_price"),
        ("sales", 3, "no_price"),
    ]
