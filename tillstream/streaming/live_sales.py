"""Streaming metrics for the sales topic. None of these jobs drops late messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    current_timestamp,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream import tables
from tillstream.functions import money, utc
from tillstream.functions.conditions import all_not_null
from tillstream.operators.dedup import get_first_per_key, exclude_stored_offsets
from tillstream.operators.joins import lookup_join
from tillstream.operators.pruning import build_key_range_filter, build_time_range_filter
from tillstream.operators.time_joins import join_forward_sums
from tillstream.session import cached
from tillstream.sinks.manifest import Batch
from tillstream.sinks.table import Table, collect_distinct_days
from tillstream.sources.topics import (
    ARRIVAL_ORDER,
    LOGS,
    POSITION_COLUMNS,
    SALES,
    Topic,
    union_topics,
)
from tillstream.streaming.runner import (
    LARGE_STATE_SETTINGS,
    StreamRunner,
    make_table_writer,
    rereading,
)

LEADERBOARD_SIZE = 20
MAX_PAYMENT_TO_SALE_DELAY = timedelta(minutes=5)


def start_unique_sales(streams: StreamRunner) -> StreamingQuery:
    """Deduplicate sales by `sale_id`, keeping the first message regardless of how late duplicates arrive."""
    job = streams.job("unique_sales", LARGE_STATE_SETTINGS)
    unique_sales = streams.table(tables.UNIQUE_SALES)
    # `dropDuplicates` keeps an arbitrary row within a batch, so keep the earliest message in state instead.
    # In a stream, `current_timestamp` is the batch timestamp, even on replay. A sale is new if and only if all
    # its messages so far have the same batch timestamp.
    sales = job.events(SALES).where(all_not_null("sale_id"))
    timestamped = sales.select(
        *unique_sales.columns, "broker_ts", current_timestamp().alias("batch_ts")
    )
    earliest = get_first_per_key(
        timestamped,
        ["sale_id"],
        ARRIVAL_ORDER,
        is_new=F.min("batch_ts") == F.max("batch_ts"),
    )
    return job.start(
        earliest.where("is_new"), make_table_writer(unique_sales), "update"
    )


def start_sliding_revenue(
    streams: StreamRunner, length: str = "1 hour", step: str = "15 minutes"
) -> StreamingQuery:
    """Aggregate revenue over sliding windows, counting exact duplicates of a sale once."""
    job = streams.job("sliding_revenue", LARGE_STATE_SETTINGS)
    windowed_revenue = (
        job.events(SALES)
        .where(all_not_null("sale_id", "event_ts"))
        .select(*SALES.columns)
        .dropDuplicates()
        .groupBy(window("event_ts", length, step))
        .agg(
            count("*").alias("sale_count"),
            money.total("amount").alias("revenue"),
            F.max("amount").alias("max_amount"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return job.start(
        windowed_revenue,
        make_table_writer(streams.table(tables.SLIDING_REVENUE)),
        "update",
    )


def start_leaderboard(
    streams: StreamRunner, stored_sales: DataFrame, size: int = LEADERBOARD_SIZE
) -> StreamingQuery:
    """Update running totals for the products in each batch and publish the top products by revenue.

    The first run bootstraps the totals from `stored_sales` and saves a snapshot of it. Messages in the snapshot
    aren't counted again, while later messages are counted even if they have since been stored.
    """
    job = streams.job("leaderboard")
    snapshot = streams.table(tables.OPENING_SALES)
    totals = streams.table(tables.PRODUCT_TOTALS)
    leaderboard = streams.table(tables.LEADERBOARD)

    def select_valid_sales(sales: DataFrame) -> DataFrame:
        return sales.where(all_not_null("product_id", "amount")).select(
            *snapshot.columns
        )

    def update_leaderboard(sales: DataFrame, batch: Batch) -> None:
        increments = sales.select(
            "product_id", lit(1).alias("sale_count"), col("amount").alias("revenue")
        )
        agg_exprs = F.sum("sale_count").alias("sale_count"), money.total(
            "revenue"
        ).alias("revenue")
        existing_totals = totals.read().join(
            sales.select("product_id").distinct(), "product_id", "left_semi"
        )
        totals.upsert(
            existing_totals.unionByName(increments)
            .groupBy("product_id")
            .agg(*agg_exprs),
            batch,
        )
        rank_order = desc("revenue"), asc("product_id")
        top_products = totals.read().orderBy(*rank_order).limit(size)
        leaderboard.replace(
            top_products.withColumn(
                "place", row_number().over(Window.orderBy(*rank_order))
            ),
            batch,
        )

    @rereading
    def process_new_sales(batch_df: DataFrame, batch: Batch) -> None:
        update_leaderboard(
            exclude_stored_offsets(batch_df, snapshot.read(), *POSITION_COLUMNS), batch
        )

    bootstrap_batch = Batch("stored sales", 0)
    snapshot.replace(stored_sales.select(*snapshot.columns).distinct(), bootstrap_batch)
    update_leaderboard(select_valid_sales(snapshot.read()), bootstrap_batch)
    return job.start(select_valid_sales(job.events(SALES)), process_new_sales)


def start_payment_matches(
    streams: StreamRunner, span: timedelta = MAX_PAYMENT_TO_SALE_DELAY
) -> StreamingQuery:
    """For each payment click, maintain the count and total amount of the user's sales within `span` after it.

    A stream-stream join would need a watermark to emit unmatched payments and would produce every payment-sale
    pair for a high-volume user. Instead, both sides are stored in daily partitions, and each batch recomputes
    the payments it may have affected.
    """
    job = streams.job("payment_matches")
    event_table = streams.table(tables.PAYMENTS_AND_SALES)
    match_table = streams.table(tables.PAYMENT_MATCHES)
    is_payment = col("topic") == LOGS.name
    sum_inputs = {"sale_count": lit(1), "amount": col("amount")}

    def read_join_input(topic: Topic) -> DataFrame:
        events = job.events(topic).where(all_not_null("user_id", "event_ts"))
        return events.where(col("action") == "payment") if topic is LOGS else events

    @rereading
    def update_matches(batch_df: DataFrame, batch: Batch) -> None:
        event_table.append(batch_df, batch)
        with cached(_get_nearby_events(event_table, batch_df, span)) as candidates:
            payments = candidates.where(is_payment & col("affected")).select(
                *POSITION_COLUMNS, "user_id", "event_ts"
            )
            matched = join_forward_sums(
                payments,
                candidates.where(~is_payment),
                "user_id",
                "event_ts",
                span,
                sum_inputs,
            )
            match_table.upsert(
                matched.withColumnRenamed("event_ts", "payment_ts"), batch
            )

    return job.start(
        union_topics(read_join_input, [LOGS, SALES]).select(*event_table.columns),
        update_matches,
    )


def _get_nearby_events(
    event_table: Table, new_events: DataFrame, span: timedelta
) -> DataFrame:
    """Return stored events in the same time bucket as a new event for that user, or in an adjacent bucket.

    Buckets are one `span` long. A new event marks its own bucket and the previous one as `affected`. The next
    bucket is included because it may contain sales that match the affected payments.
    """
    join_keys = ["user_id", "slot"]
    bucket = utc.time_bucket_index("event_ts", span)
    bucket_offset = col("step")
    buckets = (
        new_events.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy("user_id", (bucket + bucket_offset).alias("slot"))
        .agg((F.min(bucket_offset) <= 0).alias("affected"))
    )
    dates = sequence(
        *(
            utc.to_utc_date(utc.add_duration("event_ts", delta))
            for delta in (-2 * span, 2 * span)
        )
    )
    predicate = build_time_range_filter(
        new_events, "event_ts", 2 * span, "event_ts", "event_ts"
    ) & build_key_range_filter(new_events, "user_id")
    return lookup_join(
        event_table.read(
            collect_distinct_days(new_events, explode(dates)), predicate
        ).withColumn("slot", bucket),
        buckets,
        join_keys,
    )
