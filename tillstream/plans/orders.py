"""Order item status history, with a validity interval for each status (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream import tables
from tillstream.events import status_transitions
from tillstream.operators.sequences import lead, row_number
from tillstream.shop import ITEM_KEY
from tillstream.warehouse import Warehouse


def status_periods(events: DataFrame) -> DataFrame:
    """Return one row per item status change, numbered by `version` and valid until the next change."""
    status_changes = status_transitions(events).where(
        ~col("previous_status").eqNullSafe(col("status"))
    )
    periods = status_changes.with_columns(
        version=row_number(), valid_to=lead("event_ts")
    ).rows
    return periods.selectExpr(
        *ITEM_KEY,
        "int(version) AS version",
        "status",
        "event_ts AS valid_from",
        "valid_to",
    )


def build_status_periods(warehouse: Warehouse, events: DataFrame) -> None:
    """Rebuild the status history table from the order `events`."""
    warehouse.table(tables.STATUS_PERIODS).replace(status_periods(events))
