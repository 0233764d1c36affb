"""Entry points for the named reports.

Each report reads a directory of exported tables, or live warehouse tables via `Warehouse.readers`. Days,
hours and weeks are in UTC, weeks start on Monday, and strings are compared without normalisation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream import tables
from tillstream.functions import utc
from tillstream.operators.profiles import find_frequent_values, profile_columns
from tillstream.operators.unions import union_all, union_with_label
from tillstream.reports import (
    audiences,
    baskets,
    order_flow,
    orders,
    sales,
    sinks,
    topics,
    traffic,
)
from tillstream.sources.exports import (
    Exports,
    get_table_readers,
    read_all_messages,
    read_decoded,
    read_export,
)
from tillstream.sources.topics import LOGS, ORDERS, SALES, union_topics, decode
from tillstream.warehouse import Warehouse

# Default reporting period. The default as-of date is the day after it ends.
FIRST_DAY = date(2026, 3, 2)
LAST_DAY = date(2026, 4, 12)
AS_OF = LAST_DAY + utc.DAY

_ID_COLUMNS = {
    "log_history": ["user_id"],
    "sale_history": ["user_id", "product_id"],
    "order_history": ["user_id", "product_id"],
}


def order_total_reconcile(spark: SparkSession, exports: Exports) -> DataFrame:
    """Check each order's stated total against price times quantity summed over its created lines.

    The `verdict` is `ok` if they match to the cent, `incomplete` if a required value is null, and `mismatch` otherwise.
    """
    return orders.reconcile_totals(_read_orders(spark, exports))


def order_item_current_status(spark: SparkSession, exports: Exports) -> DataFrame:
    """Derive the current status of every order item; the orders table itself only holds events.

    Uses the latest event, breaking timestamp ties by highest id. Items created more than once are `ambiguous`.
    """
    return orders.get_latest_item_events(_read_orders(spark, exports))


def order_completion(spark: SparkSession, exports: Exports) -> DataFrame:
    """Report whether and when all items of each order reached a final status.

    `complete` is null if any item is ambiguous, because two lines for the same product can't be distinguished.
    """
    return orders.compute_order_completion(_read_orders(spark, exports))


def order_header_conflicts(spark: SparkSession, exports: Exports) -> DataFrame:
    """Find order numbers whose events have conflicting users or totals.

    This happens when a restarted producer reuses order numbers, and it makes all per-order metrics unreliable.
    """
    return orders.find_header_conflicts(_read_orders(spark, exports))


def orders_upsert_ignored_changes(spark: SparkSession, exports: Exports) -> DataFrame:
    """List the corrections on the orders topic that the upsert silently discards.

    The upsert never updates the order number, user, product, quantity, price or total. Returns one row per
    message and differing column, with the sent and stored values cast to strings.
    """
    return orders.find_ignored_changes(
        read_decoded(spark, exports, ORDERS), _read_orders(spark, exports)
    )


def stuck_order_items(
    spark: SparkSession, exports: Exports, as_of: date = AS_OF
) -> DataFrame:
    """List order items stuck in created, paid or shipped status for more than 72 hours at the start of `as_of`.

    Later events are ignored, so results for past dates are reproducible.
    """
    return orders.find_stuck_items(_read_orders(spark, exports), utc.midnight(as_of))


def order_backlog_daily(
    spark: SparkSession,
    exports: Exports,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Reconstruct end-of-day snapshots of the item count and value in each open status.

    Every day from `first` to `last` has a row per status, with zeros if nothing was open.
    """
    return orders.daily_backlog(_read_orders(spark, exports), first, last)


def net_revenue_daily(spark: SparkSession, exports: Exports) -> DataFrame:
    """Report daily paid, refunded and lost order value, with net revenue and its running total.

    An event's value is price times quantity. Net revenue is paid minus refunded.
    """
    return orders.daily_net_revenue(_read_orders(spark, exports))


def order_transition_violations(spark: SparkSession, exports: Exports) -> DataFrame:
    """Find order events with an invalid status transition.

    An item must start as created and then follow the order lifecycle. Repeated and unknown statuses are
    also violations, and usually indicate lost or duplicate messages.
    """
    return order_flow.find_transition_violations(_read_orders(spark, exports))


def order_transition_rates(spark: SparkSession, exports: Exports) -> DataFrame:
    """Compare the observed and expected rates of each status transition.

    Invalid transitions are listed with an expected rate of zero. Items created more than once are excluded.
    """
    return order_flow.transition_rates(_read_orders(spark, exports))


def order_stage_durations(spark: SparkSession, exports: Exports) -> DataFrame:
    """Report weekly payment, shipping and delivery durations in seconds.

    The median, the 95th percentile and the maximum are exact. An item counts in the week in which its stage ended.
    """
    return order_flow.stage_durations(_read_orders(spark, exports))


def order_outcome_probabilities(spark: SparkSession, exports: Exports) -> DataFrame:
    """Compute the probability that an item in each open status ends up delivered, cancelled, refunded or lost.

    Observed transitions, including backward ones and self-loops, are modelled as a Markov chain and solved exactly.
    """
    return order_flow.outcome_probabilities(_read_orders(spark, exports))


def product_sales_summary(spark: SparkSession, exports: Exports) -> DataFrame:
    """Summarise sales, buyers and revenue per product, including unsold and unlisted products.

    The revenue rank and running total show which products generate most of the revenue.
    """
    return sales.summarize_product_sales(
        _read_sales(spark, exports), read_export(spark, exports, "product_prices")
    )


def top_products_daily(spark: SparkSession, exports: Exports) -> DataFrame:
    """Rank each day's top ten products by revenue, with their rank on the previous day.

    The previous rank covers all products, so it is also reported for products that are new to the top ten.
    """
    return sales.daily_top_products(_read_sales(spark, exports))


def user_rfm_scores(
    spark: SparkSession, exports: Exports, as_of: date = AS_OF
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM), using sales before `as_of`.

    The score is `1 + floor(5 * p)`, where `p` is the fraction of buyers with a strictly worse value, so ties get
    the same score.
    """
    return sales.rfm_scores(_read_sales(spark, exports), as_of)


def sale_last_page_attribution(spark: SparkSession, exports: Exports) -> DataFrame:
    """Attribute each sale to the last page that its buyer viewed in the preceding hour.

    Every sale appears once; the page is null if there was no such view.
    """
    return sales.last_page_attribution(
        _read_sales(spark, exports), _read_logs(spark, exports)
    )


def products_bought_together(spark: SparkSession, exports: Exports) -> DataFrame:
    """Count co-occurrences of product pairs that share at least two orders.

    `lift` is the ratio of the observed count to the count expected if the products were independent.
    """
    return baskets.find_frequent_pairs(
        baskets.build_order_baskets(_read_orders(spark, exports))
    )


def product_families(spark: SparkSession, exports: Exports) -> DataFrame:
    """Group products into families: the connected components formed by strong co-purchase links.

    A family's id is its smallest product id; a product without strong links forms its own family.
    """
    return baskets.find_product_families(
        baskets.build_order_baskets(_read_orders(spark, exports))
    )


def frequent_product_sets(spark: SparkSession, exports: Exports) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least five orders, as bundle candidates."""
    return baskets.frequent_sets(
        baskets.build_order_baskets(_read_orders(spark, exports))
    )


def product_copurchase_rank(spark: SparkSession, exports: Exports) -> DataFrame:
    """Rank products by centrality in the co-purchase graph.

    The `score` is PageRank after 20 iterations, weighted by shared orders; scores sum to 1.
    """
    return baskets.compute_product_centrality(
        baskets.build_order_baskets(_read_orders(spark, exports))
    )


def log_metrics_rollup(spark: SparkSession, exports: Exports) -> DataFrame:
    """Count events per hour and day for dashboards, with subtotals over action and page.

    `all_actions` and `all_pages` distinguish subtotal rows from nulls in the data.
    """
    return traffic.rollup_event_counts(_read_logs(spark, exports))


def user_sessions(spark: SparkSession, exports: Exports) -> DataFrame:
    """Split each user's page activity into sessions at inactivity gaps of more than 30 minutes.

    Each session has an event count, entry and exit pages, and a payment flag. Identical rows are deduplicated.
    """
    return traffic.sessionize(_read_logs(spark, exports))


def action_funnel(spark: SparkSession, exports: Exports) -> DataFrame:
    """Count daily users at each funnel step: page view, cart, checkout and payment.

    Steps must occur in that order, with increasing timestamps on the same day; other events may occur in between.
    """
    return traffic.compute_daily_funnel(_read_logs(spark, exports))


def page_transitions(spark: SparkSession, exports: Exports) -> DataFrame:
    """Report the frequency of each page-to-page transition and the dwell time before it.

    A transition is two consecutive events from the same user within 30 minutes.
    """
    return traffic.page_transitions(_read_logs(spark, exports))


def abandoned_carts(
    spark: SparkSession, exports: Exports, as_of: date = AS_OF
) -> DataFrame:
    """Find the users and days with cart additions not followed by a payment within 24 hours.

    Additions whose 24-hour window is still open at the start of `as_of` are excluded.
    """
    return traffic.abandoned_carts(_read_logs(spark, exports), as_of)


def hourly_traffic_anomalies(
    spark: SparkSession,
    exports: Exports,
    first: date = date(2026, 3, 9),
    last: date = LAST_DAY,
) -> DataFrame:
    """Flag the hours from `first` to `last` in which an action's event count spiked or dropped.

    The baseline is the median for the same hour over the previous seven days. An hour is flagged at three times or a
    third of the baseline. Hours with no events are included, so outages are detected.
    """
    return traffic.detect_hourly_anomalies(_read_logs(spark, exports), first, last)


def user_activity_summary(spark: SparkSession, exports: Exports) -> DataFrame:
    """Summarise page activity, sales and orders in one row per user.

    Log rows and resent sales are deduplicated. Users are included if they appear in any source.
    """
    return audiences.summarize_user_activity(
        _read_logs(spark, exports),
        _read_sales(spark, exports),
        _read_orders(spark, exports),
    )


def weekly_retention(spark: SparkSession, exports: Exports) -> DataFrame:
    """Group users into cohorts by first active week and count how many return in each later week."""
    return audiences.weekly_retention(_read_logs(spark, exports))


def rolling_active_users(spark: SparkSession, exports: Exports) -> DataFrame:
    """Report exact daily, 7-day and 28-day active user counts, plus new users, for each day with activity.

    Page activity, sales and new orders all count. Later order statuses are excluded as they aren't user-initiated.
    """
    created_events = _read_orders(spark, exports).where(col("status") == "created")
    return audiences.rolling_active_users(
        [_read_logs(spark, exports), _read_sales(spark, exports), created_events]
    )


def approx_page_users(spark: SparkSession, exports: Exports) -> DataFrame:
    """Estimate daily and weekly distinct users per page, with about 1% error.

    A bounded-size sketch is stored per day and page. Weekly estimates merge these without rereading the logs.
    """
    sketch_table = Warehouse.scratch(spark).table(tables.PAGE_AUDIENCES)
    sketch_table.replace(
        audiences.build_daily_page_sketches(_read_logs(spark, exports))
    )
    return audiences.estimate_page_users(sketch_table.read())


def approx_audience_overlap(spark: SparkSession, exports: Exports) -> DataFrame:
    """Estimate weekly distinct users in the union and intersection of each pair of logs, orders and sales."""
    sources = {
        "logs": _read_logs(spark, exports),
        "sales": _read_sales(spark, exports),
        "orders": _read_orders(spark, exports),
    }
    return audiences.estimate_weekly_overlap(sources)


def trigger_row_counts(spark: SparkSession, exports: Exports) -> DataFrame:
    """Count messages and bytes per topic and ten-second trigger, for sizing the streaming jobs.

    The busiest partition's message count shows how skewed a micro-batch would be across tasks.
    """
    return topics.trigger_load(read_all_messages(spark, exports))


def topic_offset_gaps(spark: SparkSession, exports: Exports) -> DataFrame:
    """Find offset gaps in each topic partition, which may indicate data loss.

    The arrival times on either side of a gap show where to look in the producer logs.
    """
    return topics.find_offset_gaps(read_all_messages(spark, exports))


def sales_sink_reconcile(spark: SparkSession, exports: Exports) -> DataFrame:
    """Reconcile the sales table with its topic, counting messages that are stored once, duplicated, lost or pending.

    A missing message is lost if the table has advanced past its offset. Counts are per topic partition.
    """
    return sinks.reconcile_appends(
        read_export(spark, exports, SALES.export), _read_sales(spark, exports)
    )


def orders_sink_reconcile(spark: SparkSession, exports: Exports) -> DataFrame:
    """Reconcile the orders table with its topic, counting message outcomes per partition.

    An upsert keeps one position per id, so positions alone would report overwritten messages as lost. A message is
    `waiting` if the table hasn't reached its offset. Otherwise it is `applied`, `other_version` (superseded),
    `without_id`, `lost` (no stored row has its id), or `lost_update` (it should have replaced the stored row).
    """
    return sinks.reconcile_upserts(
        read_decoded(spark, exports, ORDERS), _read_orders(spark, exports), "order_id"
    )


def log_metrics_reconcile(spark: SparkSession, exports: Exports) -> DataFrame:
    """List stored per-minute counts that don't match the logs, to identify days that need a backfill.

    Counts are recomputed from the archived logs plus any unarchived messages, if the topic is available.
    An imported archive is assumed to end where the topic begins.
    """
    readers = get_table_readers(spark, exports) if isinstance(exports, str) else exports
    logs = _read_logs(spark, readers)
    if LOGS.export in readers:
        messages = readers[LOGS.export]()
        if tables.ARCHIVED_OFFSETS.name in readers:
            messages = sinks.find_unarchived_messages(
                messages, readers[tables.ARCHIVED_OFFSETS.name]()
            )
        logs = union_all(logs, decode(messages, LOGS))
    return sinks.reconcile_minute_counts(
        read_export(spark, exports, "metric_history"), logs
    )


def topic_resend_profile(spark: SparkSession, exports: Exports) -> DataFrame:
    """Count resent ids per topic, including those resent with different values or on another partition.

    The longest interval between an id's first and last arrival is the state retention needed for deduplication.
    """
    return union_topics(
        lambda topic: topics.summarize_resends(
            read_decoded(spark, exports, topic), topic
        )
    )


def payload_schema_drift(spark: SparkSession, exports: Exports) -> DataFrame:
    """List the JSON fields and value types observed on each topic, and when each was first seen.

    Decoding silently turns a renamed or retyped field into null. Here it shows up as not `declared`, or with an
    unexpected type.
    """
    return topics.detect_schema_drift(read_all_messages(spark, exports))


def watermark_delay_loss(spark: SparkSession, exports: Exports) -> DataFrame:
    """Measure how many late log events the streaming per-minute counts would drop under several watermark delays.

    Micro-batches are ten-second arrival windows. Comparing delays shows how many more events a longer one would keep.
    """
    return topics.simulate_watermark_drops(read_decoded(spark, exports, LOGS))


def approx_arrival_lag_quantiles(spark: SparkSession, exports: Exports) -> DataFrame:
    """Estimate, per topic and day, how long events take to reach the broker.

    The median and the 95th and 99th percentiles come from a sketch; the count and the maximum are exact. A negative
    lag means the producer's clock is ahead.
    """
    return topics.estimate_arrival_lag_quantiles(
        union_topics(lambda topic: read_decoded(spark, exports, topic))
    )


def sink_column_profile(spark: SparkSession, exports: Exports) -> DataFrame:
    """Profile each column of the three stored event tables, before models are built on them.

    Row, null and distinct counts and the maximum string length are all exact.
    """
    profiles = {
        name: profile_columns(read_export(spark, exports, name)) for name in _ID_COLUMNS
    }
    return union_with_label("table_name", profiles)


def approx_hot_keys(spark: SparkSession, exports: Exports) -> DataFrame:
    """Find the users and products that account for at least 1% of the rows in a stored event table.

    These hot keys cause join skew. A fixed-size sketch finds them without counting every key.
    """
    hot_keys = {
        name: find_frequent_values(read_export(spark, exports, name), cols)
        for name, cols in _ID_COLUMNS.items()
    }
    return union_with_label("table_name", hot_keys)


def _read_orders(spark: SparkSession, exports: Exports) -> DataFrame:
    return read_export(spark, exports, "order_history")


def _read_sales(spark: SparkSession, exports: Exports) -> DataFrame:
    return read_export(spark, exports, "sale_history")


def _read_logs(spark: SparkSession, exports: Exports) -> DataFrame:
    return read_export(spark, exports, "log_history")
