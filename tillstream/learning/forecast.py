"""Forecast hourly traffic from daily and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lit,
    median,
    pmod,
    timestamp_seconds,
    try_divide,
    weekday,
)

from tillstream.functions import utc
from tillstream.reports.traffic import hourly_counts
from tillstream.shop import ACTIONS

# Fraction of days dropped from each tail when computing an hour's trimmed mean count.
_TRIM_FRACTION = 0.15


def forecast_week(
    logs: DataFrame, history_start: date, forecast_start: date
) -> DataFrame:
    """Return `forecast` and `actual` counts per action and hour for the week beginning on `forecast_start`.

    The forecast distributes each weekday's median total according to the typical hourly profile. Medians and
    trimmed means make both robust to outages and spikes. The history includes every day from `history_start`
    until `forecast_start`, even days without traffic.
    """
    if forecast_start - history_start < 7 * utc.DAY:
        raise ValueError("A forecast needs at least a week of history")
    history = _dense_hourly_counts(logs, history_start, forecast_start - utc.DAY)
    weekday_medians = (
        history.groupBy("action", "weekday", utc.to_utc_date("hour_start"))
        .agg(F.sum("actual").alias("total"))
        .groupBy("action", "weekday")
        .agg(median("total").alias("total"))
    )
    percent_rank = F.percent_rank().over(
        Window.partitionBy("action", "hour").orderBy("actual", "hour_start")
    )
    hourly_profile = (
        history.withColumn("standing", percent_rank)
        .where(col("standing").between(_TRIM_FRACTION, 1 - _TRIM_FRACTION))
        .groupBy("action", "hour")
        .agg(avg("actual").alias("typical"))
        .withColumn(
            "share",
            try_divide("typical", F.sum("typical").over(Window.partitionBy("action"))),
        )
    )
    forecast = col("total") * coalesce("share", lit(1 / 24))
    return (
        _dense_hourly_counts(logs, forecast_start, forecast_start + 6 * utc.DAY)
        .join(weekday_medians, ["action", "weekday"])
        .join(hourly_profile, ["action", "hour"])
        .select("action", "hour_start", "actual", forecast.alias("forecast"))
    )


def _dense_hourly_counts(
    logs: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return `actual` counts per action and hour for an inclusive date range, zero-filling missing hours."""
    start_ts = utc.midnight(start_date)
    end_ts = utc.midnight(end_date + utc.DAY)
    time_spine = logs.sparkSession.range(
        int(start_ts.timestamp()), int(end_ts.timestamp()), utc.HOUR.seconds, 1
    ).select(
        explode(lit(list(ACTIONS))).alias("action"),
        timestamp_seconds("id").alias("hour_start"),
    )
    counts = hourly_counts(
        logs.where(col("action").isin(*ACTIONS)), start_date, end_date
    )
    return time_spine.join(counts, ["action", "hour_start"], "left").select(
        "action",
        "hour_start",
        weekday(utc.to_utc_date("hour_start")).alias("weekday"),
        pmod(utc.time_bucket_index("hour_start", utc.HOUR), lit(24)).alias("hour"),
        coalesce("cnt", lit(0)).alias("actual"),
    )
