"""Repeat purchase prediction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tillstream.events import deduplicate_sales
from tillstream.functions import utc
from tillstream.functions.conditions import all_not_null
from tillstream.learning.classifier import fit_probability, log_scale
from tillstream.operators.unions import union_all

HORIZON = timedelta(weeks=2)
_FEATURES = (
    "sales",
    "recent_sales",
    "days_since_sale",
    "days_as_buyer",
    "views",
    "recent_views",
    "days_idle",
)


def score_repeat_buyers(
    raw_sales: DataFrame,
    logs: DataFrame,
    cutoff: datetime,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Return each existing buyer's probability of purchasing within `horizon` after `cutoff`, and the actual outcome.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the cutoff.
    """
    activity = union_all(
        deduplicate_sales(raw_sales, "user_id", "event_ts").select(
            "user_id", "event_ts", lit(True).alias("is_sale")
        ),
        logs.select("user_id", "event_ts", lit(False).alias("is_sale")),
    ).where(all_not_null("user_id", "event_ts"))
    training_df = _build_buyer_features(activity, cutoff - horizon, horizon)
    probability = fit_probability(
        training_df, [log_scale(name) for name in _FEATURES], col("bought_again")
    )
    return _build_buyer_features(activity, cutoff, horizon).select(
        "user_id", "bought_again", probability.alias("probability")
    )


def _build_buyer_features(
    activity: DataFrame, as_of: datetime, horizon: timedelta
) -> DataFrame:
    """Build point-in-time buyer features at `as_of`, labelled by whether a purchase followed within `horizon`."""
    event_ts = col("event_ts")
    is_sale = col("is_sale")
    is_past = event_ts < as_of
    is_recent = is_past & (event_ts >= as_of - horizon)

    def days_since(timestamp: Column) -> Column:
        return utc.micros_between(timestamp, lit(as_of)) / utc.to_micros(utc.DAY)

    return (
        activity.where(event_ts < as_of + horizon)
        .groupBy("user_id")
        .agg(
            count_if(is_sale & is_past).alias("sales"),
            count_if(is_sale & is_recent).alias("recent_sales"),
            days_since(F.max(when(is_sale & is_past, event_ts))).alias(
                "days_since_sale"
            ),
            days_since(F.min(when(is_sale & is_past, event_ts))).alias("days_as_buyer"),
            count_if(~is_sale & is_past).alias("views"),
            count_if(~is_sale & is_recent).alias("recent_views"),
            days_since(F.max(when(is_past, event_ts))).alias("days_idle"),
            bool_or(is_sale & ~is_past).alias("bought_again"),
        )
        .where(col("sales") > 0)
    )
