"""End-to-end job that ingests three topics into tables and builds an audited daily report from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, when

from tillstream import tables
from tillstream.functions import money, utc
from tillstream.functions.conditions import all_not_null
from tillstream.operators.dedup import get_first_per_key
from tillstream.plans.models import DAILY_REPORT
from tillstream.plans.publish import BuildResult, write_audit_publish
from tillstream.sources.topics import (
    ARRIVAL_ORDER,
    LOGS,
    SALES,
    TOPICS,
    Topic,
    union_topics,
)
from tillstream.streaming.ingest import start_arrivals
from tillstream.streaming.monitor import await_queries
from tillstream.streaming.runner import StreamRunner

_REPORTED_COLUMNS = ("event_ts", "user_id", "amount", "order_number", "status")


def compute_daily_shop_metrics(read_events: Callable[[Topic], DataFrame]) -> DataFrame:
    """Compute log events, sales, revenue, new orders and active users per day.

    Events are deduplicated by ID, keeping the first arrival.
    """

    def deduplicate_events(topic: Topic) -> DataFrame:
        columns = [name for name in _REPORTED_COLUMNS if name in topic.columns]
        events = (
            read_events(topic)
            .where(all_not_null(topic.id_column))
            .select(topic.id_column, *ARRIVAL_ORDER, *columns)
        )
        return get_first_per_key(events, [topic.id_column], ARRIVAL_ORDER).select(
            *columns
        )

    new_order_number = when(col("status") == "created", col("order_number"))
    return (
        union_topics(deduplicate_events)
        .where(all_not_null("event_ts"))
        .groupBy(utc.to_utc_date("event_ts").alias("report_date"))
        .agg(
            count_if(col("topic") == LOGS.name).alias("log_events"),
            count_if(col("topic") == SALES.name).alias("sale_count"),
            money.total("amount").alias("revenue"),
            count_distinct(new_order_number).alias("orders_created"),
            count_distinct("user_id").alias("active_users"),
        )
    )


def run_daily_report(runner: StreamRunner) -> BuildResult:
    """Ingest new messages, then rebuild the report and publish it if `report_date` is unique and non-null."""
    if runner.trigger_seconds is not None:
        raise ValueError(
            "The report waits for its streams to end, so they can't run on a timer"
        )
    await_queries(*(start_arrivals(runner, topic) for topic in TOPICS))
    report = compute_daily_shop_metrics(
        lambda topic: runner.table(tables.ARRIVED_EVENTS[topic]).read()
    )
    return write_audit_publish(runner.warehouse, DAILY_REPORT, report)
