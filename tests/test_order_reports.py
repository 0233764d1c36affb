"""Tests for the order reports against hand-computed results. All events are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.rows import at, make_exports, values
from tillstream.plans.orders import build_status_periods
from tillstream.reports import queries


def event(order_number, status, time=None, product=1, **extra_fields):
    amounts = {
        name: Decimal(extra_fields[name])
        for name in ("price", "total")
        if name in extra_fields
    }
    base_fields = {
        "order_number": order_number,
        "product_id": product,
        "status": status,
        "event_ts": time and at(time),
    }
    return {**base_fields, **extra_fields, **amounts}


def make_order_history(spark, events, **other_tables):
    """Build exports with `events` as the order history, assigning sequential order IDs."""
    rows = ({"order_id": f"{index:02}", **row} for index, row in enumerate(events))
    return make_exports(spark, order_history=rows, **other_tables)


@pytest.fixture
def report(spark):
    return lambda query, *events, **kwargs: values(
        query(spark, make_order_history(spark, events), **kwargs)
    )


def test_totals_must_reconcile_to_the_cent(report):
    assert report(
        queries.order_total_reconcile,
        event("a", "created", price="0.10", quantity=3, total="0.20"),
        event("a", "created", price="-0.10", quantity=1),
        event("a", "paid", price="9", quantity=1, total="9"),
        event("b", "created", price="1", quantity=1, total="1.01"),
        event("c", "created", price="1", quantity=1, total="1"),
        event("c", "created", price="1", total="2"),
        event(None, "created"),
    ) == [
        ("a", 2, Decimal("0.20"), Decimal("0.20"), Decimal("0.20"), "ok"),
        ("b", 1, 1, Decimal("1.01"), Decimal("1.01"), "mismatch"),
        ("c", 2, None, 1, 2, "incomplete"),
    ]


def test_latest_event_is_selected_by_timestamp_then_id_with_nulls_last(report):
    events = (
        event("tie", "shipped", "10:00"),
        event("tie", "delivered", "10:00"),
        event("tie", "created"),
        event("tie", "lost", "11:00", product=2),
        event("twice", "created", "09:00"),
        event("twice", "created", "09:00"),
        event("upper", "LOST", "09:00"),
    )
    assert report(queries.order_item_current_status, *events) == [
        ("tie", 1, "01", "delivered", at("10:00"), True, 3, False),
        ("tie", 2, "03", "lost", at("11:00"), True, 1, False),
        ("twice", 1, "05", "created", at("09:00"), False, 2, True),
        ("upper", 1, "06", "LOST", at("09:00"), False, 1, False),
    ]
    assert report(queries.order_completion, *events) == [
        ("tie", 2, 2, 1, True, at("11:00")),
        ("twice", 1, 0, 0, None, None),
        ("upper", 1, 0, 0, False, None),
    ]


def test_header_conflicts_ignore_nulls(report):
    assert report(
        queries.order_header_conflicts,
        event("calm", "created", user_id=1, total="1"),
        event("calm", "paid"),
        event("reused", "created", "10:00", user_id=1),
        event("reused", None, user_id=2),
    ) == [("reused", 2, 0, 2, at("10:00"), at("10:00"))]


def test_ignored_changes_use_null_safe_comparison(spark):
    payloads = (
        b'{"order_id":"00","order_number":"a","product_id":1,"price":0.5,"status":"paid"}',
        b'{"order_id":"x"}',
    )
    messages = [
        (offset, 0, "orders", at("12:00"), payload)
        for offset, payload in enumerate(payloads)
    ]
    tables = make_order_history(
        spark, [event("a", "created", price="-12", quantity=2)], order_messages=messages
    )
    expected = [
        (0, 0, "00", "price", "-12.00", "0.50"),
        (0, 0, "00", "quantity", "2", None),
    ]
    assert values(queries.orders_upsert_ignored_changes(spark, tables)) == expected


def test_item_is_stuck_only_after_more_than_72_hours(report):
    assert report(
        queries.stuck_order_items,
        event("exactly", "paid", "2026-04-10 00:00"),
        event("longer", "paid", "2026-04-09 23:59:59.999999", user_id=3),
        event("longer", None, "2026-04-11 00:00"),
        event("longer", "shipped", "2026-04-13 00:00"),
        event("final", "lost", "2026-04-01 00:00"),
    ) == [("longer", 1, 3, "paid", at("2026-04-09 23:59:59.999999"), 72)]


def test_backlog_carries_items_forward_with_midnight_cutoff(report):
    first_day = date(2026, 4, 1)
    last_day = date(2026, 4, 2)
    backlog = report(
        queries.order_backlog_daily,
        event("a", "created", "2025-01-01 00:00", price="2", quantity=3),
        event("a", "paid", "2026-04-02 00:00", price="2", quantity=4),
        event("b", "created", "2026-04-01 23:59:59.999999", price="5"),
        first=first_day,
        last=last_day,
    )
    expected = [
        (first_day, "created", 2, 6),
        (last_day, "created", 1, 0),
        (last_day, "paid", 1, 8),
    ]
    assert len(backlog) == 6 and [row for row in backlog if row[2]] == expected


def test_net_revenue_subtracts_refunds_but_not_losses(report):
    assert report(
        queries.net_revenue_daily,
        event("a", "paid", "2026-04-01 23:59", price="5", quantity=2),
        event("a", "lost", "2026-04-01 00:00", price="3", quantity=1),
        event("b", "paid", "2026-04-03 00:00", price="5"),
        event(None, "refunded", "2026-04-03 00:00", price="4", quantity=1),
    ) == [(date(2026, 4, 1), 10, 0, 3, 10, 10), (date(2026, 4, 3), 0, 4, 0, -4, 6)]


TRANSITION_EVENTS = (
    event("a", "created", "10:00"),
    event("a", "paid", "10:00"),
    event("a", None, "10:30"),
    event("a", "paid", "11:00"),
    event("a", "shipped", "12:00"),
    event("b", "paid", "10:00"),
)


def test_repeated_status_and_invalid_initial_status_are_violations(report):
    expected = [
        ("03", "a", 1, at("11:00"), "paid", "paid", False),
        ("05", "b", 1, at("10:00"), None, "paid", False),
    ]
    assert report(queries.order_transition_violations, *TRANSITION_EVENTS) == expected


def test_transition_rates_exclude_items_created_twice(report):
    expected = [
        ("created", "paid", 1, 1, 0.7),
        ("paid", "paid", 1, 0.5, 0),
        ("paid", "shipped", 1, 0.5, 0.9),
    ]
    assert (
        report(
            queries.order_transition_rates,
            *TRANSITION_EVENTS,
            *[event("c", "created", "10:00")] * 2,
        )
        == expected
    )


def test_status_periods_merge_repeated_statuses_and_allow_zero_duration(
    spark, warehouse
):
    build_status_periods(
        warehouse, make_order_history(spark, TRANSITION_EVENTS)["order_history"]()
    )
    assert values(warehouse.read("status_periods")) == [
        ("a", 1, 1, "created", at("10:00"), at("10:00")),
        ("a", 1, 2, "paid", at("10:00"), at("12:00")),
        ("a", 1, 3, "shipped", at("12:00"), None),
        ("b", 1, 1, "paid", at("10:00"), None),
    ]


def test_stage_durations_are_grouped_by_end_week(report):
    paid_at = ["00:00:00.9", "00:00:10", "00:00:20", "00:00:30", "2026-04-12 23:58"]
    created = [event(str(number), "created", "2026-04-12 23:59") for number in range(5)]
    paid = [event(str(number), "paid", time) for number, time in enumerate(paid_at)]
    assert report(queries.order_stage_durations, *created, *paid) == [
        ("payment", date(2026, 4, 13), 4, 70, 90, 90)
    ]
