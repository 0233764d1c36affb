"""Tests for recovering renamed JSON fields. All payloads are synthetic."""

from __future__ import annotations

from tests.rows import at, frame, values
from tillstream.sources.renames import recover_renamed_fields, list_recovered_fields
from tillstream.sources.topics import MESSAGE_SCHEMA, ORDERS, decode

# Each payload with its expected (schema field, JSON key, value), or None if nothing is recovered.
CASES = [
    ('{"userId": 7}', ("user_id", "userId", "7")),
    ('{"userId": 7, "user_id": 1}', None),
    (
        '{"user_id": "unreadable", "user__id": 3, "USERID": 4, "UserId": 5}',
        ("user_id", "USERID", "4"),
    ),
    (
        '{"USERID": "3", "UserId": 3.0, "Userid": 3e0, "userID": true, "userId": -2}',
        ("user_id", "userId", "-2"),
    ),
    ('{"Quantity": 2147483648}', None),
    ('{"Price": 0.495, "price": null}', ("price", "Price", "0.50")),
    ('{"TOTAL": 123456789.0, "Total": "-12"}', ("total", "Total", "-12.00")),
    ('{"Status": ""}', ("status", "Status", "")),
    (
        '{"time_stamp": "2026-04-13T11:05:00+02:00"}',
        ("timestamp", "time_stamp", "2026-04-13T09:05:00.000000Z"),
    ),
    ('{"user-id": 1, "uſer_id": 1, "nested": {"userId": 1}, "Status": null}', None),
    ('{"userId": 7, "status": "cut off', None),
    ('[{"userId": 7}]', None),
]


def test_fills_null_fields_only_from_parseable_renamed_keys(spark):
    rows = [
        (offset, 0, ORDERS.name, at("12:00"), payload.encode())
        for offset, (payload, _) in enumerate(CASES)
    ]
    recovered_df = recover_renamed_fields(
        decode(frame(spark, MESSAGE_SCHEMA, rows), ORDERS), ORDERS
    )
    expected = [
        (0, offset, *recovery) for offset, (_, recovery) in enumerate(CASES) if recovery
    ]
    assert values(list_recovered_fields(recovered_df, ORDERS)) == expected
    assert values(recovered_df.dropna(subset="user_id"), "kafka_offset", "user_id") == [
        (0, 7),
        (1, 1),
        (2, 4),
        (3, -2),
    ]
