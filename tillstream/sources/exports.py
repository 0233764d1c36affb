"""Readers for exported tables, each stored as `<name>.parquet` (a single file or a directory)."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.topics import (
    LOGS,
    MESSAGE_SCHEMA,
    ORDERS,
    SALES,
    Topic,
    union_topics,
    decode,
)

TableReaders = Mapping[str, Callable[[], DataFrame]]
# Either the export directory or a mapping of table names to readers.
Exports = str | TableReaders

EXPORT_SCHEMAS = {
    SALES.export: MESSAGE_SCHEMA,
    ORDERS.export: MESSAGE_SCHEMA,
    LOGS.export: MESSAGE_SCHEMA,
    "sale_history": SALES.stored_schema,
    "order_history": ORDERS.stored_schema,
    "log_history": LOGS.schema,
    "metric_history": "window_start timestamp, window_end timestamp, action string, page string, cnt bigint",
    "product_prices": "product_id bigint, price decimal(10,2)",
    "model_csv_lines": "line_no bigint, line string",
    "model_rows": "id bigint, item_id bigint, event_date date",
    "model_intervals": "model_name string, start_date date, end_date date",
    "staff_salaries": "id bigint, name string, salary int",
}


def read_export(spark: SparkSession, exports: Exports, name: str) -> DataFrame:
    """Read an exported table with its declared schema, avoiding a schema inference job."""
    if not isinstance(exports, Mapping):
        return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(
            f"{exports}/{name}.parquet"
        )
    if name not in exports:
        raise ValueError(f"There is no table {name!r} among {sorted(exports)}")
    return exports[name]()


def get_table_readers(spark: SparkSession, folder: str) -> TableReaders:
    """Return a reader for each exported table in `folder`, keyed by table name."""
    return {name: partial(read_export, spark, folder, name) for name in EXPORT_SCHEMAS}


def read_decoded(spark: SparkSession, exports: Exports, topic: Topic) -> DataFrame:
    """Read a topic's exported messages and add their decoded columns."""
    return decode(read_export(spark, exports, topic.export), topic)


def read_all_messages(spark: SparkSession, exports: Exports) -> DataFrame:
    """Union the exported raw messages of all topics, labeled with a `topic` column."""
    return union_topics(lambda topic: read_export(spark, exports, topic.export))
