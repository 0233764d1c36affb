"""Ingestion jobs that write to a relational database instead of the warehouse.

Each job accepts a `table` argument so that it can also target a table with `renamed` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream import tables
from tillstream.functions.conditions import all_not_null
from tillstream.session import cached
from tillstream.sinks.database import Database, DatabaseTable
from tillstream.sinks.manifest import Batch
from tillstream.sources.topics import ORDERS, POSITION_COLUMNS
from tillstream.streaming.ingest import (
    get_latest_order_events,
    start_minute_counts,
    start_sale_messages,
    select_stored_columns,
)
from tillstream.streaming.runner import StreamRunner, rereading
from tillstream.streaming.write_log import observe_message_counts, with_write_logging

SALES_DB_TABLE = DatabaseTable(
    "sales", tables.SALES.schema, key=POSITION_COLUMNS, read_by="kafka_offset"
)
ORDERS_DB_TABLE = DatabaseTable(
    "orders",
    tables.ORDERS.schema,
    key=tables.ORDERS.merge.key,
    read_by="user_id",
    updates=tables.ORDERS.merge.updates,
)
METRICS_DB_TABLE = DatabaseTable(
    "log_metrics",
    tables.LOG_METRICS.schema,
    key=tables.LOG_METRICS.merge.key,
    read_by="window_start",
    updates=("cnt",),
    nullable_key=("action", "page"),
)


def start_sales(
    streams: StreamRunner, database: Database, table: DatabaseTable = SALES_DB_TABLE
) -> StreamingQuery:
    """Append sales messages, skipping any whose partition and offset are already stored."""
    database.create(streams.warehouse.spark, table)
    return start_sale_messages(
        streams.job("sales_to_database"),
        rereading(lambda df, _: database.write(df, table)),
    )


def start_orders(
    streams: StreamRunner, database: Database, table: DatabaseTable = ORDERS_DB_TABLE
) -> StreamingQuery:
    """Upsert the latest event per `order_id` from each batch."""
    job = streams.job("orders_to_database")
    database.create(streams.warehouse.spark, table)

    def upsert(batch_df: DataFrame, _: Batch) -> int:
        with cached(get_latest_order_events(batch_df)) as latest_df:
            database.write(latest_df, table)
            return latest_df.count()

    events_df = observe_message_counts(job.events(ORDERS), all_not_null("order_id"))
    return job.start(
        select_stored_columns(events_df, ORDERS),
        with_write_logging(job, ORDERS, upsert),
    )


def start_log_metrics(
    streams: StreamRunner, database: Database, table: DatabaseTable = METRICS_DB_TABLE
) -> StreamingQuery:
    """Upsert the per-minute counts updated by each batch."""
    database.create(streams.warehouse.spark, table)
    return start_minute_counts(
        streams, "log_metrics_to_database", lambda df, _: database.write(df, table)
    )
