"""Reconciliation reports that compare sink tables with their source topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillstream.functions import utc
from tillstream.functions.conditions import null_as_false
from tillstream.operators.joins import lookup_join
from tillstream.operators.unions import union_all
from tillstream.session import materialize
from tillstream.sources.topics import ARRIVAL_ORDER, POSITION_COLUMNS


def reconcile_appends(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the messages that are stored once, duplicated, lost or pending in each partition of one topic."""
    # This broadcast has one row per topic partition.
    earliest_offsets = messages.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("oldest")
    )
    stored_counts = (
        stored.join(broadcast(earliest_offsets), "kafka_partition")
        .where(col("kafka_offset") >= col("oldest"))
        .groupBy(*POSITION_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    joined = messages.join(stored_counts, list(POSITION_COLUMNS), "left")
    outcome = (
        when(col("copies") == 1, "stored_once")
        .when(col("copies") > 1, "doubled")
        .otherwise("lost")
    )
    return _count_outcomes(
        joined, stored, outcome, ["stored_once", "doubled", "lost", "waiting"]
    )


def reconcile_upserts(events: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Count upsert outcomes per partition for one topic's decoded `events` against a table unique on `key`.

    An event at or below the table's latest offset is `applied` if the row for its key has the same partition and
    offset, and `lost` if the key has no row. It is a `lost_update` if it is newer than the row by both arrival order
    and event time, since it should have been applied regardless of batch boundaries. Otherwise it was superseded
    and counts as `other_version`.
    """
    source_events = materialize(events.select(key, "event_ts", *ARRIVAL_ORDER))
    # A row whose message has expired from the topic has a null arrival time, so it sorts before all retained messages.
    stored_rows = stored.select(key, "event_ts", *POSITION_COLUMNS).join(
        source_events.select(key).distinct(), key, "left_semi"
    )
    stored_rows = stored_rows.join(
        source_events.select(*ARRIVAL_ORDER), list(POSITION_COLUMNS), "left"
    )
    versions = stored_rows.select(
        key,
        struct(*ARRIVAL_ORDER).alias("stored_at"),
        struct("event_ts").alias("stored_time"),
    )
    arrival = struct(*ARRIVAL_ORDER)
    stored_arrival = col("stored_at")
    outcome = (
        when(isnull(key), "without_id")
        .when(stored_arrival.isNull(), "lost")
        .when(arrival == stored_arrival, "applied")
        .when(
            (arrival > stored_arrival) & (struct("event_ts") > col("stored_time")),
            "lost_update",
        )
        .otherwise("other_version")
    )
    outcome_names = [
        "applied",
        "other_version",
        "without_id",
        "lost",
        "lost_update",
        "waiting",
    ]
    return _count_outcomes(
        lookup_join(source_events, versions, [key], "left"),
        stored,
        outcome,
        outcome_names,
    )


def find_unarchived_messages(
    messages: DataFrame, archived_offsets: DataFrame
) -> DataFrame:
    """Return the `messages` outside the archived offset range of their partition."""
    offset_ranges = archived_offsets.groupBy("kafka_partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )
    is_archived = null_as_false(
        col("kafka_offset").between(col("first_offset"), col("last_offset"))
    )
    # This broadcast has one row per topic partition.
    return (
        messages.join(broadcast(offset_ranges), "kafka_partition", "left")
        .where(~is_archived)
        .select(*messages.columns)
    )


def reconcile_minute_counts(stored: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the (minute, action, page) keys whose `stored` count differs from a recount of `logs`.

    Only the range from the first to the last stored minute is compared. Duplicate stored keys use their maximum
    count, and a key missing from either side counts as zero on that side.
    """
    keys = ["window_start", "action", "page"]
    start_micros, end_micros = stored.agg(
        unix_micros(F.min("window_start")), unix_micros(F.max("window_end"))
    ).first()
    event_ts = col("event_ts")
    actual_counts = (
        logs.where(
            (event_ts >= timestamp_micros(lit(start_micros)))
            & (event_ts < timestamp_micros(lit(end_micros)))
        )
        .groupBy(
            utc.floor_to(event_ts, utc.MINUTE).alias("window_start"), "action", "page"
        )
        .agg(count("*").alias("events"))
    )
    return (
        union_all(stored.select(*keys, "cnt"), actual_counts)
        .groupBy(*keys)
        .agg(F.max("cnt").alias("stored_cnt"), F.max("events").alias("actual_cnt"))
        .fillna(0, ["stored_cnt", "actual_cnt"])
        .where(col("stored_cnt") != col("actual_cnt"))
    )


def _count_outcomes(
    messages: DataFrame,
    stored: DataFrame,
    outcome: Column,
    outcome_names: Sequence[str],
) -> DataFrame:
    """Count each outcome per partition. Messages past the table's latest offset always count as `waiting`."""
    # This broadcast has one row per topic partition.
    latest_offsets = stored.groupBy("kafka_partition").agg(
        F.max("kafka_offset").alias("stored_up_to")
    )
    return (
        messages.join(broadcast(latest_offsets), "kafka_partition", "left")
        .withColumn(
            "fate",
            when(col("kafka_offset") <= col("stored_up_to"), outcome).otherwise(
                "waiting"
            ),
        )
        .groupBy("kafka_partition", "stored_up_to")
        .agg(*(count_if(col("fate") == name).alias(name) for name in outcome_names))
    )
