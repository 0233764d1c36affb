"""Tests that stateful streaming jobs produce the same output regardless of batch boundaries and crashes."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql
from tests.rows import at, values
from tillstream import tables
from tillstream.sinks.manifest import Manifest
from tillstream.sources.exports import read_export
from tillstream.sources.topics import ARRIVAL_ORDER, LOGS, ORDERS, SALES, TOPICS
from tillstream.streaming import checks, live_orders, live_sales, live_visitors
from tillstream.streaming.monitor import await_queries
from tillstream.streaming.replay import with_injected_crash, await_injected_failure

# Query name -> (job start function, export used to bootstrap the job, output table).
JOBS = {
    "message_quarantine": (checks.start_quarantine, None, tables.QUARANTINE),
    "sales_dedup_stream": (live_sales.start_unique_sales, None, tables.UNIQUE_SALES),
    "sliding_revenue_stream": (
        live_sales.start_sliding_revenue,
        None,
        tables.SLIDING_REVENUE,
    ),
    "product_leaderboard_stream": (
        live_sales.start_leaderboard,
        "sale_history",
        tables.LEADERBOARD,
    ),
    "payment_sale_join_stream": (
        live_sales.start_payment_matches,
        None,
        tables.PAYMENT_MATCHES,
    ),
    "order_state_stream": (
        live_orders.start_order_states,
        "order_history",
        tables.ORDER_STATES,
    ),
    "unpaid_item_alerts_stream": (
        live_orders.start_unpaid_alerts,
        None,
        tables.UNPAID_ALERTS,
    ),
    "user_sessions_stream": (live_visitors.start_sessions, None, tables.SESSIONS),
}


@pytest.mark.parametrize("name", JOBS)
def test_output_is_independent_of_batching_and_failures(
    spark, streams, feed, awkward_exports, monkeypatch, name
):
    start_job, bootstrap_export, output_table = JOBS[name]
    inputs = (
        [read_export(spark, awkward_exports, bootstrap_export)]
        if bootstrap_export
        else []
    )
    original_commit = Manifest.commit

    def send_half(half):
        for topic in TOPICS:
            messages = pq.read_table(f"{awkward_exports}/{topic.export}.parquet")
            ordered = messages.sort_by(
                [(column, "ascending") for column in ARRIVAL_ORDER]
            )
            middle = len(messages) // 2
            feed.send_table(topic, ordered[middle:] if half else ordered[:middle])

    def fail_output_commit(manifest, session, path, *args):
        if path == streams.table(output_table).path:
            raise OSError("rehearsed failure")
        return original_commit(manifest, session, path, *args)

    send_half(0)
    assert await_injected_failure(start_job(with_injected_crash(streams), *inputs))
    send_half(1)
    with monkeypatch.context() as patch:
        patch.setattr(Manifest, "commit", fail_output_commit)
        assert await_injected_failure(start_job(streams, *inputs))
    await_queries(start_job(streams, *inputs))
    assert_matches_sql(streams.table(output_table).read(), name, awkward_exports)


def test_unpaid_alert_fires_on_timeout_and_only_on_time_payment_retracts_it(
    streams, feed
):
    def send_and_get_alerts(*events):
        payloads = (
            {"order_number": n, "product_id": 1, "status": s, "timestamp": at(t)}
            for n, s, t in events
        )
        feed.send(ORDERS, *payloads)
        await_queries(live_orders.start_unpaid_alerts(streams))
        return values(streams.table(tables.UNPAID_ALERTS).read(), "order_number")

    assert (
        send_and_get_alerts(
            ("a", "created", "10:00"),
            ("b", "created", "10:00"),
            ("other", "shipped", "11:05"),
        )
        == []
    )
    assert send_and_get_alerts(("other", "delivered", "11:05:01")) == [("a",), ("b",)]
    assert send_and_get_alerts(("a", "paid", "11:00"), ("b", "paid", "11:00:01")) == [
        ("b",)
    ]


def test_late_event_merges_sessions_across_midnight(streams, feed):
    for times in (
        ["2026-04-13 23:20", "2026-04-14 00:20", "2026-04-14 00:50:01"],
        ["2026-04-13 23:50"],
    ):
        feed.send(LOGS, *({"user_id": 1, "timestamp": at(time)} for time in times))
        await_queries(live_visitors.start_sessions(streams))
    sessions = values(streams.table(tables.SESSIONS).read(), "session_start", "events")
    assert sessions == [(at("2026-04-13 23:20"), 3), (at("2026-04-14 00:50:01"), 1)]


def test_late_event_extends_start_of_multi_day_session(streams, feed):
    session_times = [
        f"2026-04-{day} {hour:02}:{minute}"
        for day in range(13, 17)
        for hour in range(24)
        for minute in (15, 45)
    ]
    for times in (session_times, ["2026-04-13 00:00"]):
        feed.send(LOGS, *({"user_id": 7, "timestamp": at(time)} for time in times))
        await_queries(live_visitors.start_sessions(streams))
    assert values(streams.table(tables.SESSIONS).read(), "session_start", "events") == [
        (at("00:00"), len(session_times) + 1)
    ]


def test_jobs_handle_min_and_max_timestamps(streams, feed):
    for topic in (LOGS, SALES):
        times = "0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z"
        feed.send(
            topic,
            *({"user_id": 1, "action": "payment", "timestamp": time} for time in times),
        )
    await_queries(
        live_visitors.start_sessions(streams), live_sales.start_payment_matches(streams)
    )
    assert values(streams.table(tables.SESSIONS).read(), "events") == [(1,), (1,)]
    assert values(streams.table(tables.PAYMENT_MATCHES).read(), "sale_count") == [
        (1,),
        (1,),
    ]


def test_burst_count_accumulates_across_restarts_and_ignores_duplicates(streams, feed):
    def send_and_get_alerts(*log_ids):
        feed.send(
            LOGS,
            *(
                {"log_id": log_id, "user_id": 1, "timestamp": at("10:00:30")}
                for log_id in log_ids
            ),
        )
        await_queries(live_visitors.start_burst_alerts(streams, threshold=3))
        return values(streams.table(tables.BURST_ALERTS).read())

    assert send_and_get_alerts("a", "b", "b") == []
    assert send_and_get_alerts("a", "c") == [(1, at("10:00"), 3)]
