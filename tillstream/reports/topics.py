"""Topic health reports: load, offset gaps, resends, schema drift and late data. `messages` need a `topic` column."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    octet_length,
    percentile_approx,
    schema_of_variant,
    struct,
    substring_index,
    try_element_at,
    when,
)

from tillstream.functions import parsing, utc
from tillstream.functions.conditions import any_of, all_not_null
from tillstream.session import materialize
from tillstream.sources.topics import TOPICS, Topic

TRIGGER = timedelta(seconds=10)
_OFFSETS_PER_BLOCK = 1 << 16


def trigger_load(
    messages: DataFrame, trigger_interval: timedelta = TRIGGER
) -> DataFrame:
    """Return the message count, payload bytes and busiest partition's message count per topic and trigger interval."""
    return (
        messages.groupBy(
            "topic",
            utc.floor_to("broker_ts", trigger_interval).alias("slot_start"),
            "kafka_partition",
        )
        .agg(
            count("*").alias("messages"), F.sum(octet_length("payload")).alias("bytes")
        )
        .groupBy("topic", "slot_start")
        .agg(
            F.sum("messages").alias("messages"),
            coalesce(F.sum("bytes"), lit(0)).alias("payload_bytes"),
            F.max("messages").alias("busiest_partition_messages"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset gaps in each topic partition, with the arrival times before and after each gap.

    A topic partition is too large to sort in one task, so offsets are split into blocks. Gaps are detected within
    each block, and between adjacent blocks by comparing their boundary messages.
    """
    keys = ["topic", "kafka_partition"]
    message = struct("kafka_offset", "broker_ts")
    with_block = messages.withColumn(
        "block", utc.floor_div(col("kafka_offset"), _OFFSETS_PER_BLOCK)
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("kafka_offset")
    within_block_pairs = with_block.select(
        *keys, lag(message).over(block_window).alias("lower"), message.alias("higher")
    )

    first_message = struct(F.min("kafka_offset"), min_by("broker_ts", "kafka_offset"))
    last_message = struct(F.max("kafka_offset"), max_by("broker_ts", "kafka_offset"))
    cross_block_pairs = (
        with_block.groupBy(*keys, "block")
        .agg(first_message.alias("first"), last_message.alias("last"))
        .select(
            *keys, lag("last").over(Window.partitionBy(*keys).orderBy("block")), "first"
        )
    )
    prev_offset = col("lower.kafka_offset")
    next_offset = col("higher.kafka_offset")
    return (
        within_block_pairs.union(cross_block_pairs)
        .where(next_offset - 1 > prev_offset)
        .select(
            *keys,
            (prev_offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - prev_offset - 1).alias("missing"),
            col("lower.broker_ts").alias("before_ts"),
            col("higher.broker_ts").alias("after_ts"),
        )
    )


def summarize_resends(events: DataFrame, topic: Topic) -> DataFrame:
    """Summarize duplicate IDs in a topic's decoded `events` in one row: counts, content changes and maximum delay."""
    first_arrival = F.min("first").alias("first")
    last_arrival = F.max("last").alias("last")
    min_partition = F.min("lowest").alias("lowest")
    max_partition = F.max("highest").alias("highest")
    arrival = col("broker_ts")
    partition = col("kafka_partition")
    return (
        events.where(all_not_null(topic.id_column))
        .withColumns(
            {
                "first": arrival,
                "last": arrival,
                "lowest": partition,
                "highest": partition,
            }
        )
        .groupBy(*topic.columns)
        .agg(
            count("*").alias("messages"),
            first_arrival,
            last_arrival,
            min_partition,
            max_partition,
        )
        .groupBy(topic.id_column)
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("contents"),
            first_arrival,
            last_arrival,
            min_partition,
            max_partition,
        )
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("ids"),
            count_if(col("messages") > 1).alias("resent_ids"),
            count_if(col("contents") > 1).alias("changed_ids"),
            count_if(col("lowest") != col("highest")).alias("cross_partition_ids"),
            F.max(utc.micros_between("first", "last")).alias("max_resend_micros"),
        )
        .where(col("ids") > 0)
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the observed top-level JSON fields, their types, and whether the topic's schema declares each field."""
    json_fields = parsing.parse_json_object(parsing.decode_utf8(col("payload"))).cast(
        "map<string, variant>"
    )
    json_types = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    json_type_map = map_from_arrays(
        lit(list(json_types)), lit(list(json_types.values()))
    )
    json_type = try_element_at(
        json_type_map, substring_index(schema_of_variant("value"), "<", 1)
    )
    is_declared = any_of(
        (col("topic") == topic.name)
        & col("member_name").isin([field.member for field in topic.fields])
        for topic in TOPICS
    )
    return (
        messages.select(
            "topic", "broker_ts", explode(json_fields).alias("member_name", "value")
        )
        .groupBy(
            "topic",
            "member_name",
            coalesce(json_type, lit("number")).alias("json_kind"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .withColumn("declared", is_declared)
    )


def simulate_watermark_drops(
    events: DataFrame,
    delays_in_minutes: Sequence[int] = (1, 5, 15, 60, 1440),
    trigger_interval: timedelta = TRIGGER,
) -> DataFrame:
    """Count how many of one topic's decoded `events` the per-minute aggregation would drop at each watermark delay.

    Windows and delays are whole minutes, so whether an event is dropped depends only on how many minutes its
    window end lags behind the latest event-time minute seen in previous batches.
    """
    batch_minute_counts = materialize(
        events.where(all_not_null("event_ts"))
        .groupBy(
            utc.time_bucket_index("broker_ts", trigger_interval).alias("batch"),
            utc.time_bucket_index("event_ts", utc.MINUTE).alias("minute"),
        )
        .agg(count("*").alias("messages"))
    )
    # This unpartitioned window processes one row per trigger, regardless of message volume.
    previous_batches = Window.orderBy("batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_minutes = (
        batch_minute_counts.groupBy("batch")
        .agg(F.max("minute").alias("latest"))
        .select("batch", F.max("latest").over(previous_batches).alias("clock"))
    )
    minutes_late = col("clock") - (col("minute") + 1)
    drop_count_columns = {delay: f"lost_{delay}" for delay in delays_in_minutes}
    minute_counts = (
        batch_minute_counts.join(max_event_minutes, "batch")
        .groupBy("minute")
        .agg(
            F.sum("messages").alias("messages"),
            *(
                F.sum(when(minutes_late >= delay, col("messages"))).alias(name)
                for delay, name in drop_count_columns.items()
            ),
        )
    )
    delay_metrics = (
        struct(
            lit(delay).alias("delay_minutes"),
            coalesce(F.sum("messages"), lit(0)).alias("messages"),
            coalesce(F.sum(name), lit(0)).alias("dropped"),
            count(name).alias("minutes_affected"),
        )
        for delay, name in drop_count_columns.items()
    )
    return minute_counts.agg(array(*delay_metrics).alias("figures")).select(
        inline("figures")
    )


def estimate_arrival_lag_quantiles(
    events: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of the lag from event time to broker arrival for decoded `events`, per topic and day.

    The rank error of each quantile is at most `1 / accuracy` of the day's message count.
    """
    probabilities = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}
    quantiles = percentile_approx("lag", list(probabilities.values()), accuracy)
    return (
        events.withColumn("lag", utc.micros_between("event_ts", "broker_ts"))
        .groupBy("topic", utc.to_utc_date("broker_ts").alias("arrival_date"))
        .agg(
            count("lag").alias("messages"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
            F.max("lag").alias("max_micros"),
        )
        .where(col("messages") > 0)
    )
