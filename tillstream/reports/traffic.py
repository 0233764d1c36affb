"""Clickstream reports. `logs` are stored log events and may contain duplicate rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    count_if,
    date_sub,
    explode,
    get,
    grouping,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillstream.functions import utc
from tillstream.functions.conditions import null_as_false, all_not_null
from tillstream.operators.joins import lookup_join
from tillstream.operators.sequences import SkewAwareWindow, lag
from tillstream.operators.sessions import build_partial_sessions, merge_sessions
from tillstream.operators.skew import HotKeys, apply_per_key
from tillstream.operators.unions import union_all
from tillstream.session import materialize
from tillstream.shop import ACTIONS, SESSION_GAP

FUNNEL_COLUMNS = ("viewed", "carted", "checked_out", "paid")
BASELINE_DAYS = 7


def rollup_event_counts(logs: DataFrame) -> DataFrame:
    """Count events at hourly and daily grain: by action and page, by action, by page, and overall."""
    # Pre-aggregate so that the eight grouping combinations expand hourly counts instead of raw events.
    hourly = (
        logs.where(all_not_null("event_ts"))
        .groupBy(utc.floor_to("event_ts", utc.HOUR).alias("hour"), "action", "page")
        .agg(F.count("*").alias("cnt"))
    )
    period_counts = hourly.withColumn("day", utc.floor_to("hour", utc.DAY)).unpivot(
        ["action", "page", "cnt"], ["hour", "day"], "grain", "period_start"
    )
    period_keys = ["grain", "period_start"]
    grouping_sets = [
        [*period_keys, *dimensions]
        for dimensions in (["action", "page"], ["action"], ["page"], [])
    ]
    return (
        period_counts.groupingSets(grouping_sets, *period_keys, "action", "page")
        .agg(
            (grouping("action") == 1).alias("all_actions"),
            (grouping("page") == 1).alias("all_pages"),
            F.sum("cnt").alias("cnt"),
        )
        .select(*period_keys, "all_actions", "all_pages", "action", "page", "cnt")
    )


def sessionize(logs: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's events into sessions with an entry page, an exit page and a payment flag."""
    page_event = struct("event_ts", "log_id", "page")
    partial_aggs = {
        "events": F.count("*"),
        "entry": F.min(page_event),
        "exit": F.max(page_event),
        "payments": count_if(col("action") == "payment"),
    }
    session_aggs = {
        "events": F.sum("events"),
        "entry_page": F.min("entry")["page"],
        "exit_page": F.max("exit")["page"],
        "paid": F.sum("payments") > 0,
    }

    def build_sessions(events: DataFrame) -> DataFrame:
        partial_sessions = build_partial_sessions(
            events.distinct(), "user_id", "event_ts", gap, **partial_aggs
        )
        return merge_sessions(partial_sessions, "user_id", gap, **session_aggs)

    return apply_per_key(
        logs.where(all_not_null("user_id", "event_ts")), ["user_id"], build_sessions
    )


def compute_daily_funnel(logs: DataFrame) -> DataFrame:
    """Count the users per day who reached each funnel step in order: view, add to cart, checkout, payment.

    Matching each step to its earliest event never excludes a later step, so a step is the minimum timestamp per
    user and day among matching events after the previous step. Non-skewed keys compute all steps after a single
    shuffle. Hot keys are aggregated step by step, so their events are never shuffled into one partition.
    """
    keys = ["user_id", "funnel_date"]
    event_ts = col("event_ts")
    funnel_events = logs.where(
        all_not_null("user_id", "event_ts") & col("action").isin(*ACTIONS)
    )
    dated_events = funnel_events.select(
        "user_id", utc.to_utc_date(event_ts).alias("funnel_date"), "action", event_ts
    )
    hot_keys = HotKeys.of(dated_events, keys)

    regular_events = dated_events.where(~hot_keys.is_hot)
    hot_events = None
    hot_steps = []
    after_previous_step = lit(True)
    if hot_keys:
        hot_events = materialize(dated_events.where(hot_keys.is_hot))
    for action, name in zip(ACTIONS, FUNNEL_COLUMNS):
        is_step = col("action") == action
        regular_events = regular_events.withColumn(
            name,
            F.min(when(is_step & after_previous_step, event_ts)).over(
                Window.partitionBy(*keys)
            ),
        )
        if hot_keys:
            candidates = (
                lookup_join(hot_events, hot_steps[-1], keys, hot=hot_keys)
                if hot_steps
                else hot_events
            )
            hot_steps.append(
                materialize(
                    candidates.where(is_step & after_previous_step)
                    .groupBy(*keys)
                    .agg(F.min(event_ts).alias(name))
                )
            )
        after_previous_step = event_ts > col(name)
    user_steps = union_all(
        regular_events.select(*keys, *FUNNEL_COLUMNS).distinct(), *hot_steps
    )
    counts = user_steps.groupBy("funnel_date").agg(
        *(F.count(name).alias(name) for name in FUNNEL_COLUMNS)
    )
    return counts.where(col(FUNNEL_COLUMNS[0]) > 0)


def page_transitions(logs: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count page-to-page transitions within sessions, with the mean dwell time on the source page."""
    valid_events = logs.where(all_not_null("user_id", "page", "event_ts"))
    user_window = SkewAwareWindow.of(
        valid_events, ["user_id"], ["event_ts", "log_id", "page"], distinct=True
    )
    dwell_micros = utc.micros_between("previous.event_ts", "event_ts")
    return (
        user_window.with_columns(previous=lag(struct("event_ts", "page")))
        .rows.where(dwell_micros <= utc.to_micros(gap))
        .groupBy(col("previous.page").alias("from_page"), col("page").alias("to_page"))
        .agg(
            F.count("*").alias("moves"),
            count_distinct("user_id").alias("users"),
            avg(dwell_micros).alias("stay"),
        )
        # Each window partition has only one row per destination page.
        .withColumn(
            "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_page"))
        )
        .withColumn("mean_seconds", col("stay") / utc.to_micros(utc.SECOND))
        .drop("stay")
    )


def abandoned_carts(logs: DataFrame, as_of: date) -> DataFrame:
    """Count cart additions with no payment in the following 24 hours, per user and day.

    Only two timestamps per user and day need checking: the last payment on the day of the addition and the first
    payment on the next day. Additions whose 24-hour window is still open at `as_of` are excluded.
    """
    dated_events = logs.where(all_not_null("user_id", "event_ts")).withColumn(
        "cart_date", utc.to_utc_date("event_ts")
    )
    event_ts = col("event_ts")
    keys = ["user_id", "cart_date"]
    additions = dated_events.where(
        (col("action") == "add_to_cart") & (event_ts < utc.midnight(as_of - utc.DAY))
    )
    payments = (
        dated_events.where(col("action") == "payment")
        .withColumn("days_later", explode(lit([0, 1])))
        .groupBy("user_id", date_sub("cart_date", "days_later").alias("cart_date"))
        .agg(
            F.max(when(col("days_later") == 0, event_ts)).alias("last_that_day"),
            F.min(when(col("days_later") == 1, event_ts)).alias("first_next_day"),
        )
    )
    is_paid = (col("last_that_day") >= event_ts) | (
        col("first_next_day") <= utc.add_duration(event_ts, utc.DAY)
    )
    return (
        lookup_join(
            additions.distinct(), payments, keys, "left", HotKeys.of(additions, keys)
        )
        .where(~null_as_false(is_paid))
        .groupBy(*keys)
        .agg(F.count("*").alias("abandoned_adds"), F.max(event_ts).alias("last_add_ts"))
    )


def hourly_counts(logs: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count events per action and hour from `start_date` through `end_date`. Hours with no events are omitted."""
    return (
        logs.where(
            all_not_null("action") & utc.within_days("event_ts", start_date, end_date)
        )
        .groupBy("action", utc.floor_to("event_ts", utc.HOUR).alias("hour_start"))
        .agg(F.count("*").alias("cnt"))
    )


def detect_hourly_anomalies(
    logs: DataFrame,
    start_date: date,
    end_date: date,
    factor: int = 3,
    min_baseline: int = 5,
) -> DataFrame:
    """Return the hours whose event count is at least `factor` times above or below the baseline.

    The baseline is the same hour's median over the previous week. Hours where it is below `min_baseline` are skipped.
    """
    days_ago = col("days_ago")
    count = col("cnt")
    baseline = col("baseline")
    target_hour = timestamp_micros(
        unix_micros("hour_start") + days_ago * utc.to_micros(utc.DAY)
    )
    # Zero counts have no row and would come last in descending order, so the median's index is unaffected.
    counts_desc = sort_array(collect_list(when(days_ago > 0, count)), asc=False)
    anomaly_type = when(count >= factor * baseline, "spike").when(
        factor * count <= baseline, "drop"
    )
    return (
        hourly_counts(logs, start_date - BASELINE_DAYS * utc.DAY, end_date)
        .withColumn("days_ago", explode(sequence(lit(0), lit(BASELINE_DAYS))))
        .groupBy("action", target_hour.alias("hour_start"))
        .agg(
            F.sum(when(days_ago == 0, count).otherwise(0)).alias("cnt"),
            get(counts_desc, BASELINE_DAYS // 2).alias("baseline"),
        )
        .withColumn("kind", anomaly_type)
        .where(
            utc.within_days("hour_start", start_date, end_date)
            & (baseline >= min_baseline)
            & all_not_null("kind")
        )
    )
