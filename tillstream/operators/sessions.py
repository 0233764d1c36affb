"""Sessionization: split each key's events wherever inactivity exceeds a gap.

Events in the same gap-sized time bucket always belong to one session. They are therefore pre-aggregated into
one partial session per bucket, and only the partial sessions are sorted. With a 30-minute gap, even the
hottest key has at most 48 per day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tillstream.functions import utc


def build_partial_sessions(
    df: DataFrame, key: str, time: str, gap: timedelta, **aggregates: Column
) -> DataFrame:
    """Aggregate events into partial sessions with `key`, `session_start`, `session_end` and `aggregates`."""
    return (
        df.groupBy(key, utc.time_bucket_index(time, gap).alias("_slot"))
        .agg(
            F.min(time).alias("session_start"),
            F.max(time).alias("session_end"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .drop("_slot")
    )


def merge_sessions(
    partial_sessions: DataFrame, key: str, gap: timedelta, **aggregates: Column
) -> DataFrame:
    """Merge partial sessions that overlap or are at most `gap` apart, computing `aggregates` per merged session."""
    window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "_pause",
            utc.micros_between(max_previous_end, "session_start") > utc.to_micros(gap),
        )
        .withColumn("_session", count_if("_pause").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .drop("_session")
    )
