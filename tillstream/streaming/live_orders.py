"""Streaming jobs that track order state. Both keep late messages and are independent of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream import tables
from tillstream.functions import utc
from tillstream.functions.conditions import null_as_false, all_not_null
from tillstream.operators.dedup import get_last_per_key
from tillstream.operators.joins import lookup_join
from tillstream.operators.pruning import build_key_range_filter
from tillstream.operators.unions import union_all
from tillstream.session import cached, materialize
from tillstream.shop import FINAL_STATUSES, ITEM_KEY
from tillstream.sinks.manifest import Batch
from tillstream.sinks.table import Table
from tillstream.sources.topics import ORDERS
from tillstream.streaming.runner import LARGE_STATE_SETTINGS, StreamRunner, rereading

PAYMENT_TIMEOUT = timedelta(hours=1)
WATERMARK_DELAY = timedelta(minutes=5)

# Break event-time ties by status so the result doesn't depend on arrival order.
_LATEST_STATUS = ("event_ts", "status")


def start_order_states(
    streams: StreamRunner, stored_events: DataFrame
) -> StreamingQuery:
    """Maintain each item's current status and each order's progress, bootstrapping from `stored_events`.

    The item table holds the state. Storing one row per item rather than per order lets very large orders be split
    across tasks. Rows are sorted by order number, so a batch reads only the pages that contain its orders.
    """
    job = streams.job("order_states")
    items = streams.table(tables.ITEM_STATES)
    orders = streams.table(tables.ORDER_STATES)

    def select_valid_events(events: DataFrame) -> DataFrame:
        return events.where(all_not_null(*items.columns)).select(*items.columns)

    @rereading
    def update_states(batch_df: DataFrame, batch: Batch) -> None:
        events = union_all(
            batch_df.withColumn("in_batch", lit(True)),
            _get_affected_order_items(items, batch_df),
        )
        with cached(
            get_last_per_key(
                events, ITEM_KEY, _LATEST_STATUS, touched=bool_or("in_batch")
            )
        ) as current:
            items.upsert(current.where("touched").hint("rebalance"), batch)
            orders.upsert(_compute_order_progress(current), batch)

    bootstrap_batch = Batch("stored events", 0)
    items.replace(
        get_last_per_key(select_valid_events(stored_events), ITEM_KEY, _LATEST_STATUS),
        bootstrap_batch,
    )
    orders.replace(_compute_order_progress(items.read()), bootstrap_batch)
    return job.start(select_valid_events(job.events(ORDERS)), update_states)


def start_unpaid_alerts(
    streams: StreamRunner, time_to_pay: timedelta = PAYMENT_TIMEOUT
) -> StreamingQuery:
    """Alert on items that are neither paid nor cancelled within `time_to_pay` of their creation.

    The job tracks its own watermark: the latest event time minus `WATERMARK_DELAY`. An unpaid item stays in a
    pending table until any message advances the watermark past its deadline. An on-time payment that arrives late
    retracts the alert. A batch reads only the pending items that become overdue and never reads the alerts table.
    """
    job = streams.job("unpaid_alerts", LARGE_STATE_SETTINGS)
    alerts = streams.table(tables.UNPAID_ALERTS)
    pending = streams.table(tables.AWAITING_PAYMENT)
    clock_table = streams.table(tables.ORDERS_CLOCK)

    @rereading
    def update_alerts(updated_items: DataFrame, batch: Batch) -> None:
        event_times = union_all(
            clock_table.read().toDF("earlier_ts"), updated_items.select("latest_ts")
        )
        max_ts = F.max(coalesce("latest_ts", "earlier_ts"))
        prev_micros, latest_micros = event_times.agg(
            unix_micros(F.max("earlier_ts")), unix_micros(max_ts)
        ).first()
        is_overdue = _is_overdue(latest_micros)
        is_unpaid = ~null_as_false(col("settled_ts") <= col("deadline"))

        open_items = updated_items.where(is_unpaid).select(*pending.columns)
        delete_keys = updated_items.where(
            all_not_null("deadline") & (is_overdue | ~is_unpaid)
        ).select(*ITEM_KEY)
        if prev_micros is not None:
            # The first read finds items that were ever due in this interval; the second checks which still are.
            candidates = pending.read(where=is_overdue & ~_is_overdue(prev_micros))
            due = pending.read(
                where=build_key_range_filter(candidates, "order_number")
            ).where(is_overdue)
            due = materialize(due.join(updated_items, list(ITEM_KEY), "left_anti"))
            open_items = open_items.unionByName(due)
            delete_keys = delete_keys.unionByName(due.select(*ITEM_KEY))
        # Write order matters: a replay after a partial failure must still find the inputs for the remaining writes.
        alerts.upsert(
            open_items.where(is_overdue),
            batch,
            delete=updated_items.where(is_overdue & ~is_unpaid),
        )
        pending.upsert(open_items.where(~is_overdue), batch, delete=delete_keys)
        clock_table.replace(event_times.agg(max_ts.alias("latest_ts")), batch)

    status = col("status")
    event_ts = col("event_ts")
    item_times = (
        job.events(ORDERS)
        .where(all_not_null(*ITEM_KEY, "event_ts"))
        .groupBy(*ITEM_KEY)
        .agg(
            F.min(when(status == "created", event_ts)).alias("created_ts"),
            F.min(when(status.isin("paid", "cancelled"), event_ts)).alias("settled_ts"),
            F.max(event_ts).alias("latest_ts"),
        )
        .withColumn("deadline", utc.add_duration("created_ts", time_to_pay))
    )
    return job.start(item_times, update_alerts, "update")


def _is_overdue(latest_micros: int) -> Column:
    return col("deadline") < timestamp_micros(
        lit(latest_micros - utc.to_micros(WATERMARK_DELAY))
    )


def _get_affected_order_items(items: Table, events: DataFrame) -> DataFrame:
    candidates = items.read(where=build_key_range_filter(events, "order_number"))
    return lookup_join(
        candidates,
        events.select("order_number").distinct(),
        ["order_number"],
        "left_semi",
    )


def _compute_order_progress(items: DataFrame) -> DataFrame:
    progress = items.groupBy("order_number").agg(
        count("*").alias("item_count"),
        count_if(col("status").isin(*FINAL_STATUSES)).alias("final_items"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return progress.withColumn("complete", col("item_count") == col("final_items"))
