"""Streaming jobs that track visitor activity. Neither job drops late messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from tillstream import tables
from tillstream.functions import utc
from tillstream.functions.conditions import all_not_null
from tillstream.operators.pruning import build_key_range_filter, build_time_range_filter
from tillstream.operators.sessions import build_partial_sessions, merge_sessions
from tillstream.session import cached
from tillstream.shop import SESSION_GAP
from tillstream.sinks.manifest import Batch
from tillstream.sinks.table import Table, collect_distinct_days
from tillstream.sources.topics import LOGS
from tillstream.streaming.runner import (
    LARGE_STATE_SETTINGS,
    StreamRunner,
    make_table_writer,
    rereading,
)

BURST_EVENTS_PER_MINUTE = 20


def start_sessions(
    streams: StreamRunner, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Maintain user sessions, including open ones, and merge sessions that a late event connects.

    Spark's session windows need a watermark to close a session, so the sessions table holds the state instead.
    Each batch's events are merged with adjacent stored sessions, and superseded sessions are deleted in the
    same write.
    """
    job = streams.job("sessions")
    sessions = streams.table(tables.SESSIONS)

    @rereading
    def update_sessions(batch_df: DataFrame, batch: Batch) -> None:
        partial_sessions = build_partial_sessions(
            batch_df,
            "user_id",
            "event_ts",
            gap,
            events=count("*"),
            payments=count_if("is_payment"),
        )
        agg_exprs = {name: F.sum(name) for name in ("events", "payments")}
        if not sessions.exists():
            sessions.upsert(
                merge_sessions(partial_sessions, "user_id", gap, **agg_exprs), batch
            )
            return
        with cached(_get_nearby_sessions(sessions, batch_df, gap)) as stored:
            combined = partial_sessions.withColumn("is_new", lit(True)).unionByName(
                stored.withColumn("is_new", lit(False))
            )
            with cached(
                merge_sessions(
                    combined, "user_id", gap, **agg_exprs, is_new=bool_or("is_new")
                )
            ) as merged:
                superseded = stored.join(
                    merged, list(sessions.spec.merge.key), "left_anti"
                )
                sessions.upsert(merged.where("is_new"), batch, delete=superseded)

    events = job.events(LOGS).where(all_not_null("user_id", "event_ts"))
    is_payment = (col("action") == "payment").alias("is_payment")
    return job.start(events.select("user_id", "event_ts", is_payment), update_sessions)


def start_burst_alerts(
    streams: StreamRunner, threshold: int = BURST_EVENTS_PER_MINUTE
) -> StreamingQuery:
    """Alert when a user has at least `threshold` distinct events in a one-minute tumbling window."""
    job = streams.job("burst_alerts", LARGE_STATE_SETTINGS)
    bursts = (
        job.events(LOGS)
        .where(all_not_null("log_id", "user_id", "event_ts"))
        .select(
            "log_id",
            "user_id",
            utc.floor_to("event_ts", utc.MINUTE).alias("window_start"),
        )
        .dropDuplicates()
        .groupBy("user_id", "window_start")
        .agg(count("*").alias("events"))
        .where(col("events") >= threshold)
    )
    return job.start(
        bursts, make_table_writer(streams.table(tables.BURST_ALERTS)), "update"
    )


def _get_nearby_sessions(
    sessions: Table, events: DataFrame, gap: timedelta
) -> DataFrame:
    """Return stored sessions that may be within `gap` of the same user's `events`."""
    # Matching sessions of up to a day end on one of these dates; longer sessions are in the null partition.
    end_dates = sequence(
        *(
            utc.to_utc_date(utc.add_duration("event_ts", delta))
            for delta in (-gap, gap + utc.DAY)
        )
    )
    predicate = build_time_range_filter(
        events, "event_ts", gap, "session_start", "session_end"
    ) & build_key_range_filter(events, "user_id")
    candidates = sessions.read(
        [None, *collect_distinct_days(events, explode(end_dates))], predicate
    )
    return candidates.join(events.select("user_id").distinct(), "user_id", "left_semi")
