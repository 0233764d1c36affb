"""Tests for reconciliation reports on warehouses populated by the jobs. All messages are synthetic."""

from __future__ import annotations

from tests.rows import at, frame, values
from tillstream.reports import queries, sinks
from tillstream.sources.exports import get_table_readers
from tillstream.sources.topics import LOGS
from tillstream.streaming import ingest
from tillstream.streaming.monitor import await_queries

OFFSET_SCHEMA = "kafka_partition int, kafka_offset bigint"


def test_log_metrics_reconcile_counts_messages_once_and_reports_only_late_drops(
    spark, streams, feed
):
    def get_mismatches(with_topic=True):
        topic_readers = get_table_readers(spark, str(feed.folder)) if with_topic else {}
        mismatches_df = queries.log_metrics_reconcile(
            spark, {**topic_readers, **streams.warehouse.readers()}
        )
        return values(mismatches_df, "window_start", "stored_cnt", "actual_cnt")

    feed.send(
        LOGS, *({"timestamp": at(time)} for time in ("10:00:10", "10:00:10", "10:20"))
    )
    await_queries(ingest.start_log_metrics(streams), ingest.start_log_archive(streams))
    assert get_mismatches() == get_mismatches(with_topic=False) == []

    feed.send(LOGS, {"timestamp": at("10:00:20")}, {"timestamp": at("10:21")})
    for start_query in (ingest.start_log_metrics, ingest.start_log_archive):
        await_queries(start_query(streams))
        assert get_mismatches() == [(at("10:00"), 2, 3)]


def test_reconcile_upserts_distinguishes_lost_pending_and_superseded_updates(spark):
    # In offset order: (order ID, event time, whether this exact message is stored in the table).
    messages = [
        ("superseded", "09:00", False),
        ("superseded", "10:00", True),
        ("stale", "10:00", True),
        ("stale", "11:00", False),
        ("superseded", "10:00", False),
        ("missing", "10:00", False),
        (None, "10:00", False),
        ("from before the topic", "10:00", False),
        ("last", "10:00", True),
        ("last", "11:00", False),
        ("new", "11:00", False),
    ]
    schema = (
        f"{OFFSET_SCHEMA}, order_id string, event_ts timestamp, broker_ts timestamp"
    )
    rows = [
        (0, offset, key, at(time), at(f"12:{offset:02}"))
        for offset, (key, time, _) in enumerate(messages)
    ]
    stored = [row for row, (*_, is_stored) in zip(rows, messages) if is_stored] + [
        (0, -1, "from before the topic", None, None)
    ]
    counts = sinks.reconcile_upserts(
        frame(spark, schema, rows), frame(spark, schema, stored), "order_id"
    ).first()
    expected = {
        "applied": 3,
        "other_version": 2,
        "without_id": 1,
        "lost": 1,
        "lost_update": 2,
        "waiting": 2,
    }
    assert counts.asDict() == {"kafka_partition": 0, "stored_up_to": 8, **expected}


def test_reconcile_appends_counts_stored_duplicated_lost_and_pending_messages(spark):
    messages_df = frame(spark, OFFSET_SCHEMA, [(0, 5), (0, 6), (0, 7), (0, 8), (1, 0)])
    stored_df = frame(spark, OFFSET_SCHEMA, [(0, 1), (0, 5), (0, 5), (0, 7)])
    columns = (
        "kafka_partition",
        "stored_up_to",
        "stored_once",
        "doubled",
        "lost",
        "waiting",
    )
    assert values(sinks.reconcile_appends(messages_df, stored_df), *columns) == [
        (0, 7, 1, 1, 1, 1),
        (1, None, 0, 0, 0, 1),
    ]
