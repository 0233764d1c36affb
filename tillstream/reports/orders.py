"""Order status, revenue and reconciliation reports. `events` are rows of the orders table."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tillstream import tables
from tillstream.events import status_events
from tillstream.functions import money, utc
from tillstream.functions.conditions import null_as_false, all_not_null
from tillstream.operators.dedup import get_last_per_key
from tillstream.operators.joins import lookup_join
from tillstream.session import materialize
from tillstream.shop import EVENT_ORDER, FINAL_STATUSES, ITEM_KEY, OPEN_STATUSES
from tillstream.sources.topics import POSITION_COLUMNS


def reconcile_totals(events: DataFrame) -> DataFrame:
    """Compare each order's stated total with price times quantity summed over its created lines, adding a `verdict`."""
    orders = (
        events.where(all_not_null("order_number") & (col("status") == "created"))
        .withColumn("value", money.line_value())
        .groupBy("order_number")
        .agg(
            count("*").alias("line_count"),
            when(count("value") == count("*"), money.total("value")).alias(
                "computed_total"
            ),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
    )
    totals_match = (col("min_total") == col("computed_total")) & (
        col("max_total") == col("computed_total")
    )
    verdict = (
        when(totals_match.isNull(), "incomplete")
        .when(totals_match, "ok")
        .otherwise("mismatch")
    )
    return orders.withColumn("verdict", verdict)


def get_latest_item_events(events: DataFrame) -> DataFrame:
    """Return the latest event per item. Items created more than once (e.g. a repeated product) are `ambiguous`."""
    latest = get_last_per_key(
        events.where(all_not_null(*ITEM_KEY)).select(
            *ITEM_KEY, "order_id", "status", "event_ts"
        ),
        ITEM_KEY,
        EVENT_ORDER,
        events=count("*"),
        ambiguous=count_if(col("status") == "created") > 1,
    )
    is_final = null_as_false(col("status").isin(*FINAL_STATUSES)).alias("is_final")
    return latest.select(
        *ITEM_KEY, "order_id", "status", "event_ts", is_final, "events", "ambiguous"
    )


def compute_order_completion(events: DataFrame) -> DataFrame:
    """Determine whether and when all items of each order reached a final status; null if any item is ambiguous."""
    return (
        get_latest_item_events(events)
        .groupBy("order_number")
        .agg(
            count("*").alias("item_count"),
            count_if("is_final").alias("final_items"),
            count_if(col("status") == "delivered").alias("delivered_items"),
            when(~bool_or("ambiguous"), bool_and("is_final")).alias("complete"),
            F.max("event_ts").alias("completed_at"),
        )
        .withColumn("completed_at", when(col("complete"), col("completed_at")))
    )


def find_header_conflicts(events: DataFrame) -> DataFrame:
    """Return order numbers whose events have more than one distinct user or total."""
    return (
        events.where(all_not_null("order_number"))
        # An order's events nearly always share one header, so pre-aggregating makes the distinct counts cheap.
        .groupBy("order_number", "user_id", "total")
        .agg(
            count("*").alias("events"),
            F.min("event_ts").alias("first"),
            F.max("event_ts").alias("last"),
        )
        .groupBy("order_number")
        .agg(
            count_distinct("user_id").alias("users"),
            count_distinct("total").alias("totals"),
            F.sum("events").alias("events"),
            F.min("first").alias("first_ts"),
            F.max("last").alias("last_ts"),
        )
        .where((col("users") > 1) | (col("totals") > 1))
    )


def find_ignored_changes(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Return values in decoded `messages` that differ from the stored row in columns the upsert never updates."""
    merge_rule = tables.ORDERS.merge
    immutable_cols = [
        name
        for name in events.columns
        if name not in (*merge_rule.key, *merge_rule.updates)
    ]
    messages_with_id = messages.where(all_not_null("order_id"))
    sent = materialize(
        messages_with_id.select(
            *POSITION_COLUMNS, "order_id", struct(*immutable_cols).alias("sent")
        )
    )
    stored = events.select("order_id", struct(*immutable_cols).alias("stored"))

    def diff_column(name: str) -> Column:
        old = col("stored")[name]
        new = col("sent")[name]
        values = old.cast("string").alias("stored_value"), new.cast("string").alias(
            "sent_value"
        )
        return when(
            ~old.eqNullSafe(new), struct(lit(name).alias("column_name"), *values)
        )

    return (
        lookup_join(sent, stored, ["order_id"])
        .select(
            *POSITION_COLUMNS,
            "order_id",
            inline(array(*map(diff_column, immutable_cols))),
        )
        .where(all_not_null("column_name"))
    )


def find_stuck_items(
    events: DataFrame, as_of: datetime, max_wait: timedelta = 72 * utc.HOUR
) -> DataFrame:
    """Return items that had been in an open status for longer than `max_wait` at `as_of`."""
    prior_events = status_events(events, "user_id").where(col("event_ts") < as_of)
    hours_waiting = utc.floor_div(
        utc.micros_between("event_ts", lit(as_of)), utc.to_micros(utc.HOUR)
    )
    return (
        get_last_per_key(prior_events, ITEM_KEY, EVENT_ORDER)
        .where(
            col("status").isin(*OPEN_STATUSES) & (col("event_ts") < as_of - max_wait)
        )
        .select(
            *ITEM_KEY,
            "user_id",
            "status",
            col("event_ts").alias("since"),
            hours_waiting.alias("hours_waiting"),
        )
    )


def daily_backlog(events: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the end-of-day item count and value per open status, from `start_date` to `end_date` inclusive.

    Each item adds +1 on the day it enters a status and -1 on the day of its next status, so
    the cost doesn't grow with how long items stay open.
    """
    dated_events = (
        status_events(events.withColumn("value", money.line_value()), "value")
        .where(col("event_ts") < utc.midnight(end_date + utc.DAY))
        .withColumn("day", greatest(utc.to_utc_date("event_ts"), lit(start_date)))
    )
    open_intervals = (
        get_last_per_key(dated_events, [*ITEM_KEY, "day"], EVENT_ORDER)
        .withColumn(
            "until", lead("day").over(Window.partitionBy(*ITEM_KEY).orderBy("day"))
        )
        .where(col("status").isin(*OPEN_STATUSES))
    )
    bounds = (
        struct(col(day).alias("day"), lit(delta).alias("step"))
        for day, delta in (("day", 1), ("until", -1))
    )
    deltas = open_intervals.select("status", "value", inline(array(*bounds))).where(
        all_not_null("day")
    )
    date_spine = (
        events.sparkSession.range(1)
        .select(explode(lit(list(OPEN_STATUSES))).alias("status"))
        .withColumn("day", explode(sequence(lit(start_date), lit(end_date))))
    )
    running_window = Window.partitionBy("status").orderBy("day")
    return (
        deltas.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("status", "day")
        .agg(
            F.sum("step").alias("items"),
            F.sum(col("step") * col("value")).alias("value"),
        )
        .select(
            col("day").alias("snapshot_date"),
            "status",
            coalesce(F.sum("items").over(running_window), lit(0)).alias("open_items"),
            money.null_as_zero(F.sum("value").over(running_window)).alias("open_value"),
        )
    )


def daily_net_revenue(events: DataFrame) -> DataFrame:
    """Return paid, refunded and lost value per day, with net revenue and its running total."""
    booking_statuses = ("paid", "refunded", "lost")
    status_totals = (
        money.total(when(col("status") == status, money.line_value())).alias(
            f"{status}_value"
        )
        for status in booking_statuses
    )
    return (
        events.where(col("status").isin(*booking_statuses) & all_not_null("event_ts"))
        .groupBy(utc.to_utc_date("event_ts").alias("booking_date"))
        .agg(*status_totals)
        .withColumn("net_value", col("paid_value") - col("refunded_value"))
        # An unpartitioned window is safe here: there is only one row per day.
        .withColumn(
            "running_net", F.sum("net_value").over(Window.orderBy("booking_date"))
        )
    )
