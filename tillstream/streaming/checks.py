"""Streaming data quality jobs that quarantine invalid messages and detect price violations."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillstream import tables
from tillstream.functions.conditions import all_not_null
from tillstream.operators.joins import lookup_join
from tillstream.session import run_concurrently
from tillstream.sinks.manifest import Batch
from tillstream.sources.topics import (
    ORDERS,
    POSITION_COLUMNS,
    SALES,
    Topic,
    union_topics,
)
from tillstream.streaming.runner import StreamRunner, rereading

_CHARGED_COLUMN = {SALES: "amount", ORDERS: "price"}


def start_quarantine(streams: StreamRunner) -> StreamingQuery:
    """Route each topic's valid messages to its events table, and quarantine the rest with their raw payload."""
    job = streams.job("quarantine")
    is_valid = col("reason").isNull()

    @rereading
    def route_batch(df: DataFrame, batch: Batch) -> None:
        outputs = {tables.QUARANTINE: df.where(~is_valid)}
        for topic, spec in tables.VALID_EVENTS.items():
            outputs[spec] = df.where(is_valid & (col("topic") == topic.name))
        writes = (
            partial(streams.table(spec).append, output_df, batch)
            for spec, output_df in outputs.items()
        )
        run_concurrently(df.sparkSession, *writes)

    events = union_topics(job.events).withColumnRenamed("defect", "reason")
    return job.start(
        events.withColumn("payload", when(~is_valid, col("payload"))), route_batch
    )


def find_price_violations(charges: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the `charges` with an unknown product, or whose `charged` is null or differs from the list price."""
    list_prices = prices.select("product_id", col("price").alias("list_price"))
    violation = (
        when(col("list_price").isNull(), "unknown_product")
        .when(col("charged").isNull(), "no_price")
        .when(col("charged") != col("list_price"), "wrong_price")
    )
    joined = lookup_join(
        charges.where(all_not_null("product_id")), list_prices, ["product_id"], "left"
    )
    return joined.withColumn("problem", violation).where(all_not_null("problem"))


def start_price_check(
    streams: StreamRunner, read_prices: Callable[[], DataFrame]
) -> StreamingQuery:
    """Record price violations in sales and order events. The price list is reloaded for each batch."""
    job = streams.job("price_check")
    findings_table = streams.table(tables.PRICE_FINDINGS)

    def read_charges(topic: Topic) -> DataFrame:
        return job.events(topic).select(
            *POSITION_COLUMNS,
            "product_id",
            col(_CHARGED_COLUMN[topic]).alias("charged"),
        )

    @rereading
    def append_violations(df: DataFrame, batch: Batch) -> None:
        findings_table.append(find_price_violations(df, read_prices()), batch)

    return job.start(union_topics(read_charges, _CHARGED_COLUMN), append_violations)
