"""Definitions of all warehouse tables maintained by the jobs."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import when

from tillstream.functions import utc
from tillstream.operators.merge import MergeRule
from tillstream.shop import ITEM_KEY
from tillstream.sinks.table import TableSpec
from tillstream.sources import topics

TABLES_BY_NAME: dict[str, TableSpec] = {}


def _register_table(name: str, schema: str, **options: Any) -> TableSpec:
    TABLES_BY_NAME[name] = TableSpec(name, schema, **options)
    return TABLES_BY_NAME[name]


# Ingestion job outputs.

SALES = _register_table("sales", topics.SALES.stored_schema)
ORDERS = _register_table(
    "orders",
    topics.ORDERS.stored_schema,
    merge=MergeRule(
        key=("order_id",), updates=("status", "event_ts", *topics.BROKER_COLUMNS)
    ),
)
_ARRIVAL_STRUCT = (
    "struct<broker_ts: timestamp, kafka_partition: int, kafka_offset: bigint>"
)
GUARDED_ORDERS = _register_table(
    "guarded_orders",
    f"{ORDERS.schema}, first_arrival {_ARRIVAL_STRUCT}, update_arrival {_ARRIVAL_STRUCT}",
    merge=MergeRule(
        key=ORDERS.merge.key,
        updates=(*ORDERS.merge.updates, "update_arrival"),
        only_if_later="event_ts",
        arrivals=("first_arrival", "update_arrival"),
    ),
)
LOG_METRICS = _register_table(
    "log_metrics",
    "window_start timestamp, window_end timestamp, action string, page string, cnt bigint",
    day_column="window_date",
    day_from=lambda: utc.to_utc_date("window_start"),
    merge=MergeRule(key=("window_start", "window_end", "action", "page")),
)
LOG_ARCHIVE = _register_table(
    "log_archive", f"{topics.LOGS.schema}, event_date date", day_column="event_date"
)
ARCHIVED_OFFSETS = _register_table(
    "archived_offsets", "kafka_partition int, first_offset bigint, last_offset bigint"
)

# Decoded topics and quarantined messages.

QUARANTINE = _register_table(
    "quarantine",
    "topic string, kafka_partition int, kafka_offset bigint, reason string, payload binary",
)
REDRIVEN = _register_table(
    "redriven", "topic string, kafka_partition int, kafka_offset bigint, reason string"
)
ORDERS_QUARANTINE = _register_table("orders_quarantine", QUARANTINE.schema)
VALID_EVENTS = {
    topic: _register_table(f"sound_{topic.name}", topic.stored_schema)
    for topic in topics.TOPICS
}
RECOVERED_EVENTS = {
    topic: _register_table(
        f"recovered_{topic.name}",
        f"{topic.stored_schema}, recovered_from struct<{', '.join(f'{name}: string' for name in topic.columns)}>",
    )
    for topic in topics.TOPICS
}
ARRIVED_EVENTS = {
    topic: _register_table(
        f"arrived_{topic.name}", f"{topic.stored_schema}, broker_ts timestamp"
    )
    for topic in topics.TOPICS
}
STREAM_PROGRESS = _register_table(
    "stream_progress",
    "job string, batch_id bigint, started_at timestamp, input_rows bigint, duration_ms bigint, "
    "rows_per_second double, state_rows bigint, state_bytes bigint, late_messages bigint, "
    "watermark timestamp",
)
WRITE_LOG = _register_table(
    "write_log",
    "job string, topic string, batch_id bigint, last_arrival timestamp, rows_read bigint, rows_skipped bigint, "
    "rows_late bigint, rows_written bigint",
)

# Real-time sales metrics.

UNIQUE_SALES = _register_table("unique_sales", SALES.schema)
SLIDING_REVENUE = _register_table(
    "sliding_revenue",
    "window_start timestamp, window_end timestamp, sale_count bigint, revenue decimal(38,2), "
    "max_amount decimal(10,2)",
    merge=MergeRule(key=("window_start",)),
)
OPENING_SALES = _register_table(
    "opening_sales",
    "kafka_partition int, kafka_offset bigint, product_id bigint, amount decimal(10,2)",
    sorted_by=topics.POSITION_COLUMNS,
)
PRODUCT_TOTALS = _register_table(
    "product_totals",
    "product_id bigint, sale_count bigint, revenue decimal(38,2)",
    merge=MergeRule(key=("product_id",)),
)
LEADERBOARD = _register_table("leaderboard", f"place int, {PRODUCT_TOTALS.schema}")
PRICE_FINDINGS = _register_table(
    "price_findings",
    "topic string, kafka_partition int, kafka_offset bigint, product_id bigint, charged decimal(10,2), "
    "list_price decimal(10,2), problem string",
)
PAYMENTS_AND_SALES = _register_table(
    "payments_and_sales",
    "topic string, kafka_partition int, kafka_offset bigint, user_id bigint, event_ts timestamp, "
    "amount decimal(10,2)",
    day_column="event_date",
    day_from=lambda: utc.to_utc_date("event_ts"),
    sorted_by=("unix_seconds(event_ts) div 900", "user_id"),
)
PAYMENT_MATCHES = _register_table(
    "payment_matches",
    "kafka_partition int, kafka_offset bigint, user_id bigint, payment_ts timestamp, sale_count bigint, "
    "amount decimal(38,2)",
    merge=MergeRule(key=topics.POSITION_COLUMNS),
)

# Real-time order state.

ITEM_STATES = _register_table(
    "item_states",
    "order_number string, product_id bigint, event_ts timestamp, status string",
    merge=MergeRule(key=ITEM_KEY),
    sorted_by=ITEM_KEY,
)
ORDER_STATES = _register_table(
    "order_states",
    "order_number string, item_count bigint, final_items bigint, complete boolean, last_event_ts timestamp",
    merge=MergeRule(key=("order_number",)),
)
UNPAID_ALERTS = _register_table(
    "unpaid_alerts",
    "order_number string, product_id bigint, created_ts timestamp, deadline timestamp",
    merge=MergeRule(key=ITEM_KEY),
)
AWAITING_PAYMENT = _register_table(
    "awaiting_payment",
    UNPAID_ALERTS.schema,
    merge=UNPAID_ALERTS.merge,
    sorted_by=ITEM_KEY,
)
ORDERS_CLOCK = _register_table("orders_clock", "latest_ts timestamp")

# Real-time visitor state.


def _session_partition_date() -> Column:
    """Return the session's UTC end date. The rare sessions longer than a day go to the null partition."""
    is_short_session = utc.micros_between(
        "session_start", "session_end"
    ) <= utc.to_micros(utc.DAY)
    return when(is_short_session, utc.to_utc_date("session_end"))


SESSIONS = _register_table(
    "sessions",
    "user_id bigint, session_start timestamp, session_end timestamp, events bigint, payments bigint",
    day_column="end_date",
    day_from=_session_partition_date,
    merge=MergeRule(key=("user_id", "session_start", "session_end")),
    sorted_by=("unix_seconds(session_end) div 3600", "user_id"),
)
BURST_ALERTS = _register_table(
    "burst_alerts",
    "user_id bigint, window_start timestamp, events bigint",
    merge=MergeRule(key=("user_id", "window_start")),
)

# The model pipeline and other batch models.

SEED_MODEL = _register_table(
    "seed_model",
    "id bigint, item_id bigint, event_date date",
    sorted_by=("event_date",),
)
SEED_BAD_LINES = _register_table("seed_bad_lines", "line_no bigint, line string")
INCREMENTAL_MODEL = _register_table(
    "incremental_model", SEED_MODEL.schema, day_column="event_date"
)
FULL_MODEL = _register_table(
    "full_model", "item_id bigint, num_orders bigint, first_event_date date"
)
FINISHED_DAYS = _register_table(
    "finished_days", "model_name string, start_date date, end_date date"
)
STAFF_MODEL = _register_table("staff_model", "id bigint, name string, salary int")
CLEAN_SALES = _register_table(
    "clean_sales",
    f"{SALES.schema}, sale_date date, copies bigint",
    day_column="sale_date",
)
SALES_WITHOUT_ID = _register_table("sales_without_id", SALES.schema)
DAILY_SALES = _register_table(
    "daily_sales",
    "sale_date date, product_id bigint, sale_count bigint, buyers bigint, revenue decimal(38,2)",
    day_column="sale_date",
)
DAILY_REPORT = _register_table(
    "daily_report",
    "report_date date, log_events bigint, sale_count bigint, revenue decimal(38,2), orders_created bigint, "
    "active_users bigint",
)
STATUS_PERIODS = _register_table(
    "status_periods",
    "order_number string, product_id bigint, version int, status string, valid_from timestamp, "
    "valid_to timestamp",
)
PAGE_AUDIENCES = _register_table(
    "page_audiences", "event_date date, page string, events bigint, users binary"
)

# For each audited model, the rows that failed an audit in its latest candidate build.
AUDIT_VIOLATIONS = {
    model: _register_table(
        f"{model.name}_offenders", f"audit string, {model.schema}, copies bigint"
    )
    for model in (FULL_MODEL, STAFF_MODEL, DAILY_REPORT)
}

# Maps export names to their corresponding warehouse tables.
EXPORTED_TABLES = {
    "sale_history": SALES,
    "order_history": ORDERS,
    "log_history": LOG_ARCHIVE,
    "metric_history": LOG_METRICS,
    "model_rows": INCREMENTAL_MODEL,
    "model_intervals": FINISHED_DAYS,
}
