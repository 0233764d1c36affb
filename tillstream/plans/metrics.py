"""Batch backfill of the per-minute counts written by the log metrics stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillstream import tables
from tillstream.functions import utc
from tillstream.streaming.ingest import minute_counts
from tillstream.warehouse import Warehouse


def backfill_metrics(
    warehouse: Warehouse, logs: DataFrame, first_day: date, last_day: date
) -> None:
    """Recompute `first_day` through `last_day` from archived `logs` to recover dropped late events or lost state."""
    counts = minute_counts(logs.where(utc.within_days("event_ts", first_day, last_day)))
    warehouse.table(tables.LOG_METRICS).replace_days(
        counts, utc.date_range(first_day, last_day)
    )
