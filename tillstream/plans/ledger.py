"""The ledger of completed date intervals: `model_name`, `start_date` and `end_date`, with inclusive bounds.

Intervals may overlap, repeat or leave gaps. A day is completed if any interval covers it, even if the day
had no rows. A model's ledger is stored in the same warehouse directory as its data, so a promotion or a
rollback switches both atomically.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from tillstream import tables
from tillstream.sinks.table import Table
from tillstream.warehouse import Warehouse


def get_ledger_table(warehouse: Warehouse, model_name: str) -> Table:
    """Return the ledger table for `model_name`, which may be shared with other models."""
    return warehouse.home(model_name).table(tables.FINISHED_DAYS)


def finished_days(warehouse: Warehouse, model_name: str) -> DataFrame:
    """Read the ledger rows for `model_name`."""
    return (
        get_ledger_table(warehouse, model_name)
        .read()
        .where(col("model_name") == model_name)
    )


def clip_intervals(ledger: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Clip the ledger's intervals to [`first_day`, `last_day`], dropping those entirely outside that range."""
    bounds = {
        "start_date": greatest("start_date", lit(first_day)),
        "end_date": least("end_date", lit(last_day)),
    }
    return (
        ledger.withColumns(bounds)
        .where(col("start_date") <= col("end_date"))
        .select("model_name", *bounds)
    )


def find_missing_days(
    ledger: DataFrame, models: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each `day` in [`first_day`, `last_day`] missing from the ledger, per `model_name` in `models`."""
    expected = models.select(
        "model_name",
        lit(first_day).alias("start_date"),
        lit(last_day).alias("end_date"),
    )
    completed = clip_intervals(ledger, first_day, last_day)
    intervals = expected.withColumn("done", lit(False)).unionByName(
        completed.withColumn("done", lit(True))
    )
    return (
        intervals.where(col("start_date") <= col("end_date"))
        .select(
            "model_name",
            "done",
            explode(sequence("start_date", "end_date")).alias("day"),
        )
        .groupBy("model_name", "day")
        .agg(bool_or("done").alias("done"))
        .where(~col("done"))
        .drop("done")
    )


def collapse_days_to_intervals(days: DataFrame, *sum_columns: str) -> DataFrame:
    """Collapse each model's consecutive days into ledger intervals, summing `sum_columns` per interval."""
    row_number = F.row_number().over(Window.partitionBy("model_name").orderBy("day"))
    return (
        days.withColumn("run", date_sub("day", row_number))
        .groupBy("model_name", "run")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in sum_columns),
        )
        .drop("run")
    )


def build_backlog_report(
    ledger: DataFrame,
    models: DataFrame,
    source: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Report the missing intervals and their pending `source` row counts for each `model_name` in `models`."""
    rows_per_day = (
        source.where(col("event_date").between(first_day, last_day))
        .groupBy(col("event_date").alias("day"))
        .agg(count("*").alias("waiting_rows"))
    )
    missing_days = find_missing_days(ledger, models, first_day, last_day)
    return collapse_days_to_intervals(
        missing_days.join(rows_per_day, "day", "left"), "waiting_rows"
    ).select(
        "model_name",
        col("start_date").alias("first_day"),
        col("end_date").alias("last_day"),
        (datediff("end_date", "start_date") + 1).alias("days"),
        "waiting_rows",
    )
