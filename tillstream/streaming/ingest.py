"""Ingestion jobs that append sales, upsert orders and aggregate page activity per minute.

Each job starts and returns a streaming query. Per-batch transformations are plain DataFrame functions, shared by
the warehouse and database versions of a job.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    timestamp_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream import tables
from tillstream.functions import utc
from tillstream.functions.conditions import all_not_null
from tillstream.operators.dedup import get_last_per_key, exclude_stored_offsets
from tillstream.operators.merge import collapse_changes
from tillstream.session import cached, run_concurrently
from tillstream.sinks.manifest import Batch
from tillstream.sources.topics import (
    ARRIVAL_ORDER,
    BROKER_COLUMNS,
    LOGS,
    ORDERS,
    POSITION_COLUMNS,
    SALES,
    Topic,
)
from tillstream.streaming.runner import (
    BatchWriter,
    StreamingJob,
    StreamRunner,
    make_table_writer,
    rereading,
)
from tillstream.streaming.write_log import (
    observe_message_counts,
    observe_aggregation_counts,
    with_write_logging,
)

METRIC_WATERMARK_DELAY = "5 minutes"

# By default Spark applies a new watermark to late events one batch after it advances, or immediately if a no-data
# batch runs in between. With a single stateful operator it can always apply it immediately, without no-data batches,
# so the same events count as late whether the job was busy, idle or stopped.
_EAGER_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def select_stored_columns(events: DataFrame, topic: Topic) -> DataFrame:
    """Select the columns to store: the topic's declared fields and the Kafka metadata."""
    return events.select(*topic.columns, *BROKER_COLUMNS)


def get_latest_order_events(events: DataFrame) -> DataFrame:
    """Return the latest event per `order_id` by event time, breaking ties by highest partition and offset."""
    keyed_events = select_stored_columns(events, ORDERS).where(all_not_null("order_id"))
    return get_last_per_key(keyed_events, ["order_id"], ["event_ts", *POSITION_COLUMNS])


def minute_counts(events: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count log events per minute, action and page, in batch or streaming. Null event times are excluded."""
    return (
        events.where(all_not_null("event_ts"))
        .groupBy(
            utc.floor_to("event_ts", utc.MINUTE).alias("window_start"),
            "action",
            "page",
            *extra_keys,
        )
        .agg(count("*").alias("cnt"))
        .withColumn("window_end", utc.add_duration("window_start", utc.MINUTE))
    )


def start_sales(streams: StreamRunner, recover: bool = False) -> StreamingQuery:
    """Append every sales message, valid or not, to the sales table exactly once.

    The checkpoint tracks which batches are committed. If it is lost, `recover` replays the topic from the earliest
    offset and deduplicates against the table, appending only messages whose partition and offset aren't stored yet.
    """
    if recover:
        streams = replace(streams, start_position="earliest")
    job = streams.job("sales")
    sales = streams.table(tables.SALES)

    @rereading
    def append_missing(df: DataFrame, batch: Batch) -> None:
        sales.append(exclude_stored_offsets(df, sales.read(), *POSITION_COLUMNS), batch)

    return start_sale_messages(
        job, append_missing if recover else make_table_writer(sales)
    )


def start_sale_messages(job: StreamingJob, writer: BatchWriter) -> StreamingQuery:
    """Stream every sales message to `writer`, projected with `select_stored_columns`."""
    events = observe_message_counts(job.events(SALES), usable=lit(True))
    return job.start(
        select_stored_columns(events, SALES), with_write_logging(job, SALES, writer)
    )


def start_orders(streams: StreamRunner) -> StreamingQuery:
    """Upsert each batch's latest event per `order_id`. A later batch overwrites it, even with an older event.

    Messages without an ID can't be upserted and go to the orders quarantine with their raw payload.
    """
    job = streams.job("orders")
    orders = streams.table(tables.ORDERS)
    quarantine = streams.table(tables.ORDERS_QUARANTINE)
    is_missing_id = col("order_id").isNull()
    error_details = struct(
        lit(ORDERS.name).alias("topic"), col("defect").alias("reason"), "payload"
    )

    def upsert_batch(df: DataFrame, batch: Batch) -> int:
        with cached(df):
            upsert_count, invalid_count = df.agg(
                count_distinct("order_id"), count_if(is_missing_id)
            ).first()
            writes = [lambda: orders.upsert(get_latest_order_events(df), batch)]
            if invalid_count:
                writes.append(
                    lambda: quarantine.append(
                        df.where(is_missing_id).select(*POSITION_COLUMNS, "evidence.*"),
                        batch,
                    )
                )
            run_concurrently(df.sparkSession, *writes)
        return upsert_count

    events = observe_message_counts(job.events(ORDERS), ~is_missing_id).withColumn(
        "evidence", when(is_missing_id, error_details)
    )
    return job.start(
        events.select(*orders.columns, "evidence"),
        with_write_logging(job, ORDERS, upsert_batch),
    )


def start_guarded_orders(streams: StreamRunner) -> StreamingQuery:
    """Upsert order events in arrival order, but never let an older event overwrite a newer one.

    Each row stores its messages' arrival times, so it doesn't matter if one topic partition is read ahead of another.
    """
    job = streams.job("guarded_orders")
    orders = streams.table(tables.GUARDED_ORDERS)

    def upsert_batch(df: DataFrame, batch: Batch) -> None:
        orders.upsert(collapse_changes(df, orders.spec.merge, order=()), batch)

    keyed_events = job.events(ORDERS).where(all_not_null("order_id"))
    with_arrivals = keyed_events.withColumns(
        dict.fromkeys(orders.spec.merge.arrivals, struct(*ARRIVAL_ORDER))
    )
    return job.start(with_arrivals.select(*orders.columns), upsert_batch)


def start_log_metrics(streams: StreamRunner) -> StreamingQuery:
    """Upsert the per-minute counts updated by each batch. Counts are absolute, so replays are idempotent."""
    return start_minute_counts(
        streams, "log_metrics", make_table_writer(streams.table(tables.LOG_METRICS))
    )


def start_minute_counts(
    streams: StreamRunner, job_name: str, writer: BatchWriter
) -> StreamingQuery:
    """Stream updated `minute_counts` of the logs topic to `writer`, evicting state older than the watermark."""
    job = streams.job(job_name, _EAGER_WATERMARK_SETTINGS)
    events = job.events(LOGS).select("action", "page", "event_ts", "broker_ts")
    timestamped = observe_message_counts(events, all_not_null("event_ts")).where(
        all_not_null("event_ts")
    )
    # Spark's initial watermark is the Unix epoch. Clamp earlier times to it so nothing in the first batch is late.
    clamped = timestamped.withColumn(
        "clock", greatest("event_ts", timestamp_micros(lit(0)))
    )
    # Spark drops late rows after partial aggregation, so it can't count late messages. Each message is therefore also
    # counted in a per-minute, per-batch `tally` group under the same watermark. These sum to the messages retained.
    stack_expr = expr(
        "stack(2, action, page, NULL, NULL, NULL, current_timestamp()) AS (action, page, tally)"
    )
    stacked = clamped.withWatermark("clock", METRIC_WATERMARK_DELAY).select(
        "event_ts", "clock", stack_expr
    )
    counts = minute_counts(stacked, window("clock", "1 minute"), col("tally"))
    is_metric_row = isnull("tally")
    updated_counts = observe_aggregation_counts(
        counts, messages_kept=when(~is_metric_row, col("cnt")), written=is_metric_row
    )
    columns = "window_start", "window_end", "action", "page", "cnt"
    return job.start(
        updated_counts.select(*columns), with_write_logging(job, LOGS, writer), "update"
    )


def start_arrivals(streams: StreamRunner, topic: Topic) -> StreamingQuery:
    """Append a topic's decoded messages and their arrival times to a table for batch models to read."""
    table = streams.table(tables.ARRIVED_EVENTS[topic])
    job = streams.job(table.spec.name)
    return job.start(job.events(topic).select(*table.columns), make_table_writer(table))


def start_log_archive(streams: StreamRunner) -> StreamingQuery:
    """Archive log events without their Kafka metadata, partitioned by event date.

    Each batch's offset ranges are stored in a separate table, so the archive can be read together with the topic.
    """
    job = streams.job("log_archive")
    archive = streams.table(tables.LOG_ARCHIVE)
    offsets = streams.table(tables.ARCHIVED_OFFSETS)
    offset_range = F.min("kafka_offset").alias("first_offset"), F.max(
        "kafka_offset"
    ).alias("last_offset")

    @rereading
    def archive_batch(df: DataFrame, batch: Batch) -> None:
        archive.append(df, batch)
        offsets.append(df.groupBy("kafka_partition").agg(*offset_range), batch)

    events = job.events(LOGS).select(
        *LOGS.columns,
        utc.to_utc_date("event_ts").alias("event_date"),
        *POSITION_COLUMNS,
    )
    return job.start(events, archive_batch)
