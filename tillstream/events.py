"""Base transformations of the stored event tables, shared by models, reports and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillstream.functions.conditions import all_not_null
from tillstream.operators.dedup import get_first_per_key
from tillstream.operators.sequences import WindowFunction, SkewAwareWindow, lag
from tillstream.shop import EVENT_ORDER, ITEM_KEY
from tillstream.sources.topics import POSITION_COLUMNS


def deduplicate_sales(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate sales by `sale_id`, keeping the row with the lowest broker position.

    Returns `sale_id`, `columns` and the row count per sale as `copies`. Rows with a null `sale_id` are dropped.
    Producer retries and replayed batches create duplicates, so the sales table can't be aggregated directly.
    """
    sales_with_id = df.where(all_not_null("sale_id")).select(
        *dict.fromkeys(["sale_id", *POSITION_COLUMNS, *columns])
    )
    deduplicated = get_first_per_key(
        sales_with_id, ["sale_id"], POSITION_COLUMNS, copies=count("*")
    )
    return deduplicated.select("sale_id", *columns, "copies")


def status_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select order events with a non-null item key, status and event time, including any `extra_columns`."""
    return events.where(all_not_null(*ITEM_KEY, "status", "event_ts")).select(
        *ITEM_KEY, *EVENT_ORDER, "status", *extra_columns
    )


def status_transitions(
    events: DataFrame, **window_functions: WindowFunction
) -> SkewAwareWindow:
    """Build an ordered window over each item's `status_events`, adding `previous_status` and `window_functions`."""
    window = SkewAwareWindow.of(status_events(events), ITEM_KEY, EVENT_ORDER)
    return window.with_columns(previous_status=lag("status"), **window_functions)
