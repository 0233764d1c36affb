"""Tests for repairing and redriving quarantined messages. All payloads are synthetic."""

from __future__ import annotations

import pytest

from tests.rows import at, frame, values
from tillstream import tables
from tillstream.cli import main
from tillstream.plans.redrive import repair_events, redrive, read_unreleased_messages
from tillstream.sinks.table import Table
from tillstream.sources.topics import LOGS, MESSAGE_SCHEMA, ORDERS, SALES
from tillstream.streaming.checks import start_quarantine
from tillstream.streaming.monitor import await_queries

# Each payload with its expected (order_id, user_id, quantity) after repair, or None if it can't be repaired.
CASES = [
    ('{"orderId": "a"}', ("a", None, None)),
    ('{"order_id": "b", "user_id": "-7", "quantity": "2"}', ("b", -7, 2)),
    ('{"order_id": "c", "user_id": "7", "userId": 8}', ("c", 7, None)),
    ('{"order_id": "d", "user_id": "guest", "userId": 8, "Quantity": 1}', ("d", 8, 1)),
    ('{"order_id": "e", "user_id": 7.0}', None),
    ('{"order_id": "f", "user_id": " 7"}', None),
    ('{"order_id": "g", "quantity": "2147483648"}', None),
    ('{"orderId": "h", "timestamp": "soon"}', None),
    ('{"order_id": null, "user_id": "7"}', None),
]


def test_applies_only_lossless_repairs(spark):
    rows = [
        (offset, 0, ORDERS.name, at("12:00"), payload.encode())
        for offset, (payload, _) in enumerate(CASES)
    ]
    events_df = repair_events(frame(spark, MESSAGE_SCHEMA, rows), ORDERS)
    assert values(events_df, "order_id", "user_id", "quantity") == [
        repaired for _, repaired in CASES if repaired
    ]


def test_redrive_is_idempotent_across_crash_and_reruns(
    streams, feed, warehouse, monkeypatch, capsys
):
    def fail_on_redriven_append(table, df, original_append=Table.append):
        if table.spec is tables.REDRIVEN:
            raise OSError("made-up failure")
        original_append(table, df)

    feed.send(
        SALES,
        {"sale_id": "a", "user_id": 1},
        {"saleId": "b"},
        {"sale_id": "c", "user_id": "3"},
        b'{"sale_id',
    )
    feed.send(LOGS, {"log_id": "a"}, {"log_id": "b", "user_id": True})
    await_queries(start_quarantine(streams))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Table, "append", fail_on_redriven_append)
        redrive(warehouse)
    assert redrive(warehouse) == 2
    main(["redrive", "--warehouse", warehouse.root])
    assert "0 messages released, 2 still quarantined" in capsys.readouterr().out
    sales = values(
        warehouse.read("sound_sales"),
        "sale_id",
        "user_id",
        "kafka_offset",
        "kafka_topic",
    )
    assert sales == [
        ("a", 1, 0, "sales"),
        ("b", None, 1, "sales"),
        ("c", 3, 2, "sales"),
    ]
    assert values(read_unreleased_messages(warehouse), "topic", "kafka_offset") == [
        ("logs", 1),
        ("sales", 3),
    ]
