"""Entry points that run the streaming jobs against a directory of exported tables.

Each function runs a job in a scratch warehouse until the topics are fully consumed and returns its output. Use
`tillstream stream` to run the same jobs continuously against Kafka and a persistent warehouse.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillstream import tables
from tillstream.functions import money, utc
from tillstream.operators.audits import count_row_occurrences
from tillstream.sinks.database import DatabaseTable, get_configured_database
from tillstream.sources.exports import read_export
from tillstream.sources.topics import LOGS, ORDERS, SALES, TOPICS
from tillstream.streaming import (
    checks,
    ingest,
    live_orders,
    live_sales,
    live_visitors,
    to_database,
)
from tillstream.streaming.monitor import ProgressMonitor, await_queries
from tillstream.streaming.replay import (
    Replay,
    backlog,
    with_injected_crash,
    await_injected_failure,
    with_failing_writer,
)

# Arrival time at which replay scenarios split the exported topics into "before" and "after".
ARRIVAL_CUTOFF = utc.midnight(date(2026, 4, 15))


def sales_stream_append(spark: SparkSession, exports: str) -> DataFrame:
    """Append the entire sales topic to an empty sales table and return the table.

    The table has one row per message, including its partition and offset. Nothing is deduplicated or filtered, so a
    resent sale appears twice and an unparseable payload becomes a row of nulls.
    """
    streams = backlog(spark, exports)
    await_queries(ingest.start_sales(streams))
    return streams.table(tables.SALES).read()


def sales_append_crash_replay(spark: SparkSession, exports: str) -> DataFrame:
    """Recover the sales job from a lost checkpoint, injecting one crash during recovery.

    The topic is reread from the beginning, and only offsets missing from the table are appended, including gaps.
    The first attempt crashes between writing its batch and committing the checkpoint. Returns each stored row
    with its `copies` count to show that neither attempt introduced duplicates.
    """
    streams = backlog(spark, exports)
    sales = streams.warehouse.adopt(exports, "sale_history")
    await_injected_failure(
        ingest.start_sales(with_injected_crash(streams), recover=True)
    )
    await_queries(ingest.start_sales(streams, recover=True))
    return count_row_occurrences(sales.read())


def sales_start_from_latest(
    spark: SparkSession, exports: str, first_start: datetime = ARRIVAL_CUTOFF
) -> DataFrame:
    """Start the sales job from the latest offsets, stop it a day later, and restart it after a long pause.

    Messages that arrived before `first_start` are never read. The restart is also configured with `latest` but
    resumes from the checkpoint, so the returned table contains every message from `first_start` onward.
    """
    replay = Replay.of(spark, exports, SALES, start="latest")
    stop_time = first_start + utc.DAY
    for since, before in (
        (None, first_start),
        (first_start, stop_time),
        (stop_time, None),
    ):
        replay.deliver(since, before)
        await_queries(ingest.start_sales(replay.streams))
    return replay.streams.table(tables.SALES).read()


def orders_stream_upsert(spark: SparkSession, exports: str) -> DataFrame:
    """Upsert the entire orders topic into the stored orders as a single batch and return the table.

    The message with the latest event time is used for each `order_id`. New IDs are inserted with all columns; for
    existing IDs, only the status, event time and broker columns are updated. Messages without an ID are quarantined.
    """
    streams = backlog(spark, exports)
    orders = streams.warehouse.adopt(exports, "order_history")
    await_queries(ingest.start_orders(streams))
    return orders.read()


def orders_upsert_daily_restarts(spark: SparkSession, exports: str) -> DataFrame:
    """Upsert the orders topic in one run per arrival date, resuming from the checkpoint each time.

    Event times are not compared across batches: the last batch containing an ID sets its status, event time and
    broker columns, while the other columns keep their originally inserted values.
    """
    replay = Replay.of(spark, exports, ORDERS)
    orders = replay.streams.warehouse.adopt(exports, "order_history")
    for day in replay.arrival_days():
        replay.deliver_day(day)
        await_queries(ingest.start_orders(replay.streams))
    return orders.read()


def orders_upsert_time_guard(spark: SparkSession, exports: str) -> DataFrame:
    """Upsert the orders topic so that only a strictly later event can overwrite a stored one.

    Messages are applied in arrival order, and null event times sort first. Unlike the plain upsert, the result
    is independent of batch boundaries and replays.
    """
    streams = backlog(spark, exports)
    orders = streams.table(tables.GUARDED_ORDERS)
    arrival_cols = orders.spec.merge.arrivals
    orders.replace(
        read_export(spark, exports, "order_history").withColumns(
            dict.fromkeys(arrival_cols, lit(None))
        )
    )
    await_queries(ingest.start_guarded_orders(streams))
    return orders.read().drop(*arrival_cols)


def log_metrics_stream_upsert(spark: SparkSession, exports: str) -> DataFrame:
    """Count log events by minute, action and page, and upsert the counts into the stored metrics.

    Counts overwrite the stored values instead of incrementing them, so writes are idempotent. A null action or
    page is a valid key value. The backlog is processed as a single batch here, so no event is late.
    """
    streams = backlog(spark, exports)
    metrics = streams.warehouse.adopt(exports, "metric_history")
    await_queries(ingest.start_log_metrics(streams))
    return metrics.read()


def log_metrics_restart_late_drop(spark: SparkSession, exports: str) -> DataFrame:
    """Count log events in one run per arrival date, preserving open windows and the watermark across restarts.

    An event is dropped if its one-minute window ended at least five minutes before the latest event in earlier
    batches. Late messages are counted and logged per batch. Returns the metrics table, which starts empty.
    """
    replay = Replay.of(spark, exports, LOGS)
    for day in replay.arrival_days():
        replay.deliver_day(day)
        await_queries(ingest.start_log_metrics(replay.streams))
    return replay.streams.table(tables.LOG_METRICS).read()


def log_archive_append(spark: SparkSession, exports: str) -> DataFrame:
    """Archive the decoded logs topic, partitioned by event date, to keep it beyond the broker's retention period.

    Each message produces one row, without broker columns. Late events go to the partition for their event date,
    and events without a valid timestamp go to the null partition.
    """
    streams = backlog(spark, exports)
    await_queries(ingest.start_log_archive(streams))
    return streams.table(tables.LOG_ARCHIVE).read()


def stream_progress_monitor(spark: SparkSession, exports: str) -> DataFrame:
    """Run the three ingestion jobs concurrently while replaying messages day by day, and return per-batch metrics.

    Row count, duration, throughput, state size, dropped late messages and watermark show whether a job is keeping
    up. Batch boundaries depend on timing, but each job's `input_rows` sum to its topic's message count.
    """
    replay = Replay.of(spark, exports, *TOPICS)
    streams = replace(replay.streams, trigger_seconds=0)
    progress_table = streams.table(tables.STREAM_PROGRESS)
    queries = [
        ingest.start_sales(streams),
        ingest.start_orders(streams),
        ingest.start_log_metrics(streams),
    ]
    monitor = ProgressMonitor(queries, progress_table)
    try:
        for day in replay.arrival_days():
            replay.deliver_day(day)
        for query in queries:
            query.processAllAvailable()
    finally:
        monitor.stop()
    return progress_table.read()


def sink_batch_write_log(spark: SparkSession, exports: str) -> DataFrame:
    """Run the three ingestion jobs once per arrival date and return their per-batch write log.

    The log counts messages read, messages skipped for a missing order ID or event time, messages dropped as late,
    and rows written to the sink after deduplication or aggregation. A replayed batch is logged only once.
    """
    replay = Replay.of(spark, exports, *TOPICS)
    streams = replace(replay.streams, keep_write_log=True)
    for day in replay.arrival_days():
        replay.deliver_day(day)
        await_queries(
            ingest.start_sales(streams),
            ingest.start_orders(streams),
            ingest.start_log_metrics(streams),
        )
    batches = streams.table(tables.WRITE_LOG).read().where("rows_read > 0")
    day = utc.to_utc_date("last_arrival")
    return batches.select(
        "topic",
        day.alias("batch_date"),
        "rows_read",
        "rows_skipped",
        "rows_late",
        "rows_written",
    )


def sales_database_append(spark: SparkSession, exports: str) -> DataFrame:
    """Append the sales topic to a relational database and read it back to verify the load.

    Returns the row counts, offset range, total amount and latest event time for each topic partition.
    Uses the database in the session configuration, falling back to an embedded one.
    """
    streams = backlog(spark, exports)
    table = _make_scratch_table(to_database.SALES_DB_TABLE)
    database = get_configured_database(spark, streams.warehouse.root)
    await_queries(to_database.start_sales(streams, database, table))
    return (
        database.read(spark, table)
        .groupBy("kafka_partition")
        .agg(
            count("*").alias("stored_rows"),
            count("sale_id").alias("with_id"),
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            F.sum("amount").cast(money.TOTAL_TYPE).alias("amount"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )


def orders_database_upsert(
    spark: SparkSession, exports: str, cut: datetime = ARRIVAL_CUTOFF
) -> DataFrame:
    """Upsert the orders topic into a relational database in two batches, recovering from a writer failure.

    The first batch holds messages that arrived before `cut`, and the second holds the rest. In the second, one
    parallel writer fails mid-transaction and is rolled back and retried. Returns the resulting database table.
    """
    replay = Replay.of(spark, exports, ORDERS)
    table = _make_scratch_table(to_database.ORDERS_DB_TABLE)
    streams = replay.streams
    database = get_configured_database(spark, streams.warehouse.root)
    replay.deliver(before=cut)
    await_queries(to_database.start_orders(streams, database, table))
    replay.deliver(since=cut)
    # With task retries enabled, Spark retries the failed writer itself and the query needs no restart.
    if await_injected_failure(
        to_database.start_orders(streams, with_failing_writer(database), table)
    ):
        await_queries(to_database.start_orders(streams, database, table))
    return database.read(spark, table)


def log_metrics_database_upsert(
    spark: SparkSession, exports: str, cut: datetime = ARRIVAL_CUTOFF
) -> DataFrame:
    """Upsert the per-minute counts into a relational database in two runs, before and after `cut`.

    With a plain unique key, every update with a null action or page would insert a duplicate row. This upsert is
    null-safe and updates the row in place. Returns the resulting database table.
    """
    replay = Replay.of(spark, exports, LOGS)
    table = _make_scratch_table(to_database.METRICS_DB_TABLE)
    database = get_configured_database(spark, replay.streams.warehouse.root)
    for since, before in ((None, cut), (cut, None)):
        replay.deliver(since, before)
        await_queries(to_database.start_log_metrics(replay.streams, database, table))
    return database.read(spark, table)


def message_quarantine(spark: SparkSession, exports: str) -> DataFrame:
    """Split all three topics into valid events and quarantined messages, and return the quarantine table.

    Invalid messages retain their raw bytes, partition and offset so they can be inspected and resent. The `reason`
    is the first match among `empty`, `malformed`, `bad_field` and `no_id`.
    """
    streams = backlog(spark, exports)
    await_queries(checks.start_quarantine(streams))
    return streams.table(tables.QUARANTINE).read()


def catalog_price_check_stream(spark: SparkSession, exports: str) -> DataFrame:
    """Validate incoming sales and order messages against the price list and return the findings.

    The `problem` is `unknown_product`, `no_price` or `wrong_price`. Prices are compared in cents so that a
    producer's floating-point error isn't reported as a mismatch.
    """
    streams = backlog(spark, exports)
    await_queries(
        checks.start_price_check(
            streams, lambda: read_export(spark, exports, "product_prices")
        )
    )
    return streams.table(tables.PRICE_FINDINGS).read()


def sales_dedup_stream(spark: SparkSession, exports: str) -> DataFrame:
    """Deduplicate sales for consumers that can't handle resent messages.

    The first message to arrive for each `sale_id` is kept. Later ones are dropped regardless of their delay or
    payload.
    """
    streams = backlog(spark, exports)
    await_queries(live_sales.start_unique_sales(streams))
    return streams.table(tables.UNIQUE_SALES).read()


def sliding_revenue_stream(spark: SparkSession, exports: str) -> DataFrame:
    """Aggregate sale counts and revenue over one-hour windows that slide every 15 minutes.

    Messages with identical fields count as one sale, and each sale falls into four windows. Late sales still
    update their windows.
    """
    streams = backlog(spark, exports)
    await_queries(live_sales.start_sliding_revenue(streams))
    return streams.table(tables.SLIDING_REVENUE).read()


def product_leaderboard_stream(spark: SparkSession, exports: str) -> DataFrame:
    """Maintain running totals per product, bootstrapped from stored sales, and return the final top 20 by revenue.

    The stored table and the topic overlap, so messages are deduplicated by partition and offset. Revenue ties are
    broken by ascending product ID.
    """
    streams = backlog(spark, exports)
    await_queries(
        live_sales.start_leaderboard(
            streams, read_export(spark, exports, "sale_history")
        )
    )
    return streams.table(tables.LEADERBOARD).read()


def payment_sale_join_stream(spark: SparkSession, exports: str) -> DataFrame:
    """Join each payment click to the same user's sales in the following five minutes.

    Returns every payment with the count and total amount of its sales; unmatched payments have a count of zero.
    The result is independent of arrival order across the two topics.
    """
    streams = backlog(spark, exports)
    await_queries(live_sales.start_payment_matches(streams))
    return streams.table(tables.PAYMENT_MATCHES).read()


def order_state_stream(spark: SparkSession, exports: str) -> DataFrame:
    """Track how many items in each order have a final status, bootstrapping from the stored events.

    Each item takes the status of its latest event regardless of arrival order, so a newer event can also reopen a
    completed order.
    """
    streams = backlog(spark, exports)
    await_queries(
        live_orders.start_order_states(
            streams, read_export(spark, exports, "order_history")
        )
    )
    return streams.table(tables.ORDER_STATES).read()


def unpaid_item_alerts_stream(spark: SparkSession, exports: str) -> DataFrame:
    """Alert on order items that were neither paid nor cancelled within an hour of their creation.

    Alerts fire as event time advances, without requiring another message for the item. Returns the alerts still
    active at the end of the topic. A payment made after the deadline doesn't clear an alert.
    """
    streams = backlog(spark, exports)
    await_queries(live_orders.start_unpaid_alerts(streams))
    return streams.table(tables.UNPAID_ALERTS).read()


def user_sessions_stream(spark: SparkSession, exports: str) -> DataFrame:
    """Incrementally sessionize the logs topic by user, including open sessions.

    An inactivity gap of more than 30 minutes ends a session. An out-of-order event that connects two sessions
    merges them.
    """
    streams = backlog(spark, exports)
    await_queries(live_visitors.start_sessions(streams))
    return streams.table(tables.SESSIONS).read()


def user_burst_alerts_stream(spark: SparkSession, exports: str) -> DataFrame:
    """Flag each user and minute with 20 or more distinct log events, a rate that suggests automated traffic.

    Events are deduplicated by `log_id`, so resent messages don't trigger alerts.
    """
    streams = backlog(spark, exports)
    await_queries(live_visitors.start_burst_alerts(streams))
    return streams.table(tables.BURST_ALERTS).read()


def _make_scratch_table(table: DatabaseTable) -> DatabaseTable:
    """Return the table definition with a unique name so a run doesn't modify a configured database's real tables."""
    return replace(table, name=f"{table.name}_{uuid.uuid4().hex[:12]}")
