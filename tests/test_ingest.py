"""Tests for the ingestion jobs covering restarts, crashes and late events. All messages are synthetic."""

from __future__ import annotations

import json
import logging
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import arrow_table, at, frame, values
from tillstream import tables
from tillstream.session import temporary_settings
from tillstream.sources.brokers import FolderBroker
from tillstream.sources.exports import read_export
from tillstream.sources.topics import LOGS, MESSAGE_SCHEMA, ORDERS, SALES
from tillstream.streaming import ingest
from tillstream.streaming.monitor import ProgressMonitor, await_queries
from tillstream.streaming.queries import stream_progress_monitor
from tillstream.streaming.replay import with_injected_crash, await_injected_failure

# Three batches of event times. The watermark is 00:05:00 for the second batch and 00:05:30 for the third.
LATE_BATCHES = (
    ["00:00:10", "00:00:50", "00:10:00"],
    ["00:04:59", "00:07:00", "00:10:30"],
    ["00:04:30", "00:05:00"],
)
COUNTS_AFTER_LATE_BATCHES = [
    (at("00:00"), 2),
    (at("00:05"), 1),
    (at("00:07"), 1),
    (at("00:10"), 2),
]


def send_views(feed, times):
    feed.send(LOGS, *({"action": "page_view", "timestamp": at(time)} for time in times))


def test_sales_are_written_exactly_once_after_crash_and_restart(streams, feed, caplog):
    feed.send(SALES, {"sale_id": "a"}, b"not json")
    assert await_injected_failure(ingest.start_sales(with_injected_crash(streams)))
    feed.send(SALES, {"sale_id": "a"}, None, {"sale_id": "b"})
    with caplog.at_level(logging.INFO, "tillstream"):
        await_queries(ingest.start_sales(streams))
    stored = values(streams.table(tables.SALES).read(), "kafka_offset", "sale_id")
    assert stored == [(0, "a"), (1, None), (2, "a"), (3, None), (4, "b")]
    assert "sales: batch 1 with 3 rows" in caplog.text


def test_start_position_applies_only_to_first_run(streams, feed):
    for sale_id, start_position in (
        ("before", "latest"),
        ("during the stop", "latest"),
        ("later", "earliest"),
    ):
        feed.send(SALES, {"sale_id": sale_id})
        await_queries(
            ingest.start_sales(replace(streams, start_position=start_position))
        )
    assert values(streams.table(tables.SALES).read(), "sale_id") == [
        ("during the stop",),
        ("later",),
    ]


def test_recovery_backfills_missing_offsets_and_preserves_existing_rows(
    spark, streams, feed
):
    sales = streams.table(tables.SALES)
    sales.replace(
        frame(
            spark,
            sales.spec.schema,
            [{"sale_id": "kept", "kafka_partition": 0, "kafka_offset": 1}] * 2,
        )
    )
    feed.send(
        SALES, {"sale_id": "hole"}, {"sale_id": "stored already"}, {"sale_id": "new"}
    )
    await_queries(
        ingest.start_sales(replace(streams, start_position="latest"), recover=True)
    )
    assert values(sales.read(), "kafka_offset", "sale_id") == [
        (0, "hole"),
        (1, "kept"),
        (1, "kept"),
        (2, "new"),
    ]


def test_processing_time_trigger_ingests_new_messages(streams, feed):
    query = ingest.start_sales(
        replace(streams, start_position="latest", trigger_seconds=1)
    )
    try:
        feed.send(SALES, {"sale_id": "a"})
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(streams.table(tables.SALES).read(), "sale_id") == [("a",)]


def test_order_upsert_applies_stale_events_unless_guarded(streams, feed):
    def make_event(status, price, time):
        return {
            "order_id": "a",
            "status": status,
            "price": price,
            "timestamp": time and at(time),
        }

    first_batch = [
        make_event("created", 1, "10:00"),
        make_event("paid", 2, "11:00"),
        make_event("untimed", 3, None),
        {"status": "paid"},
    ]
    for batch in (first_batch, [make_event("older", 4, "09:00"), b""]):
        feed.send(ORDERS, *batch)
        await_queries(
            ingest.start_orders(streams), ingest.start_guarded_orders(streams)
        )

    columns = "status", "price", "kafka_offset"
    assert values(streams.table(tables.ORDERS).read(), *columns) == [
        ("older", Decimal(2), 4)
    ]
    assert values(streams.table(tables.GUARDED_ORDERS).read(), *columns) == [
        ("paid", Decimal(1), 1)
    ]
    quarantined = values(
        streams.table(tables.ORDERS_QUARANTINE).read(), "reason", "payload"
    )
    assert quarantined == [("empty", b""), ("no_id", b'{"status": "paid"}')]


def test_open_windows_and_watermark_are_restored_after_crashes(streams, feed):
    progress = streams.table(tables.STREAM_PROGRESS)
    for times in LATE_BATCHES:
        send_views(feed, times)
        assert await_injected_failure(
            ingest.start_log_metrics(with_injected_crash(streams))
        )
        ProgressMonitor([ingest.start_log_metrics(streams)], progress).wait()
    assert (
        values(streams.table(tables.LOG_METRICS).read(), "window_start", "cnt")
        == COUNTS_AFTER_LATE_BATCHES
    )
    # The state store holds one row per open one-minute window, plus a counter row for each batch that added to it.
    assert values(progress.read(), "batch_id", "late_messages", "state_rows") == [
        (0, 0, 4),
        (1, 1, 5),
        (2, 1, 7),
    ]


def test_same_late_events_are_dropped_without_restarts(spark, streams, feed):
    original_settings = spark.conf.getAll
    query = ingest.start_log_metrics(replace(streams, trigger_seconds=0))
    try:
        for times in LATE_BATCHES:
            send_views(feed, times)
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        values(streams.table(tables.LOG_METRICS).read(), "window_start", "cnt")
        == COUNTS_AFTER_LATE_BATCHES
    )
    assert spark.conf.getAll == original_settings


def test_first_batch_never_drops_events_as_late(streams, feed):
    for _ in range(2):
        send_views(feed, ["1969-12-31 23:00:30", "10:00"])
        await_queries(ingest.start_log_metrics(streams))
    counts = values(streams.table(tables.LOG_METRICS).read(), "window_start", "cnt")
    assert counts == [(at("1969-12-31 23:00"), 1), (at("10:00"), 2)]


def test_small_metrics_batch_writes_single_file(streams, feed):
    send_views(feed, [f"10:{minute:02}" for minute in range(60)])
    await_queries(ingest.start_log_metrics(streams))
    assert len(streams.table(tables.LOG_METRICS).read().inputFiles()) == 1


def test_archive_is_partitioned_by_event_date(streams, feed):
    feed.send(LOGS, {"page": "", "timestamp": "2025-04-13T23:30:00-01:00"}, b"not json")
    feed.send(LOGS, {"page": "", "timestamp": "2025-04-14T00:30:00"})
    throttled_streams = replace(
        streams, broker=FolderBroker(str(feed.folder), {"maxFilesPerTrigger": "1"})
    )
    assert await_injected_failure(
        ingest.start_log_archive(with_injected_crash(throttled_streams))
    )
    await_queries(ingest.start_log_archive(throttled_streams))
    archived = values(streams.table(tables.LOG_ARCHIVE).read(), "page", "event_date")
    assert archived == [(None, None), ("", date(2025, 4, 14)), ("", date(2025, 4, 14))]


def test_monitor_counts_every_message(spark, awkward_exports):
    progress = stream_progress_monitor(spark, awkward_exports)
    topics = {"log_metrics": LOGS, "orders": ORDERS, "sales": SALES}
    expected = [
        (job, read_export(spark, awkward_exports, t.export).count(), t is LOGS)
        for job, t in topics.items()
    ]
    assert (
        values(
            progress.groupBy("job").agg(F.sum("input_rows"), F.max("state_rows") > 0)
        )
        == expected
    )
    assert progress.count() == progress.select("job", "batch_id").distinct().count()


def test_monitor_records_batches_evicted_from_recent_progress(spark, streams, feed):
    for _ in range(6):
        feed.send(SALES, {"sale_id": "a"})
    throttled_streams = replace(
        streams, broker=FolderBroker(str(feed.folder), {"maxFilesPerTrigger": "1"})
    )
    progress = streams.table(tables.STREAM_PROGRESS)
    with temporary_settings(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}
    ):
        ProgressMonitor([ingest.start_sales(throttled_streams)], progress).wait()
    assert values(progress.read(), "batch_id", "input_rows") == [
        (batch_id, 1) for batch_id in range(6)
    ]


def test_write_log_records_each_batch_once_and_counts_late_messages(streams, feed):
    logging_streams = replace(streams, keep_write_log=True)
    for times in (
        ["00:00:10", "00:00:50", "00:10:00"],
        ["00:04:58", "00:04:59", "00:05:00"],
        ["00:01:00"] * 3,
        [],
    ):
        feed.send(
            LOGS, *({"timestamp": at(time)} for time in times), {"page": "untimed"}
        )
        assert await_injected_failure(
            ingest.start_log_metrics(with_injected_crash(logging_streams))
        )
        await_queries(ingest.start_log_metrics(logging_streams))
    columns = "batch_id", "rows_read", "rows_skipped", "rows_late", "rows_written"
    logged = values(streams.table(tables.WRITE_LOG).read(), *columns)
    assert logged == [
        (0, 4, 1, 0, 2),
        (1, 4, 1, 2, 1),
        (2, 4, 1, 3, 0),
        (3, 1, 1, 0, 0),
    ]


@pytest.mark.parametrize("partitions", [(0, 1), (1, 0)])
def test_guarded_upsert_is_independent_of_partition_read_order(
    streams, feed, partitions
):
    # Each message is (arrival time, price, status, event time).
    messages_by_partition = {
        0: [("12:00", 1, "created", "10:00"), ("12:01", 2, "paid", "11:00")],
        1: [("12:02", 3, "as late", "11:00")],
    }
    for partition in partitions:
        rows = []
        for offset, (arrival, price, status, time) in enumerate(
            messages_by_partition[partition]
        ):
            payload = {
                "order_id": "a",
                "price": price,
                "status": status,
                "timestamp": at(time).isoformat(),
            }
            rows.append(
                (
                    offset,
                    partition,
                    ORDERS.name,
                    at(arrival),
                    json.dumps(payload).encode(),
                )
            )
        feed.send_table(ORDERS, arrow_table(MESSAGE_SCHEMA, rows))
        await_queries(ingest.start_guarded_orders(streams))
    assert values(streams.table(tables.GUARDED_ORDERS).read(), "price", "status") == [
        (Decimal(1), "paid")
    ]
