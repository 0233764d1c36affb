"""Predict the cancellation probability of newly created order items."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from tillstream.functions.conditions import all_not_null
from tillstream.learning.classifier import fit_probability, log_scale
from tillstream.operators.joins import lookup_join
from tillstream.session import materialize
from tillstream.shop import EXPECTED_TRANSITION_RATES, ITEM_KEY

# Smoothing strength: at this many items, a user's history has the same weight as the shop-wide prior.
_PRIOR_ITEM_COUNT = 10


def score_cancellations(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on order `events` before `cutoff`, and score the paid or cancelled items created at or after it.

    Features come from the item's created event and the user's cancellation rate before the cutoff.
    """
    train_items = materialize(
        _get_labelled_items(events.where(col("event_ts") < cutoff))
    )
    user_stats = (
        train_items.where(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("user_items"),
            count_if("cancelled").alias("user_cancelled"),
        )
    )
    # Leave-one-out encoding: exclude each row's own label from its user's stats to avoid target leakage.
    train_df = lookup_join(train_items, user_stats, ["user_id"], "left").withColumns(
        {
            "user_items": col("user_items") - 1,
            "user_cancelled": col("user_cancelled") - col("cancelled").cast("int"),
        }
    )
    features = [
        log_scale("price"),
        log_scale("quantity"),
        log_scale("total"),
        _user_excess_cancel_rate(),
    ]
    probability = fit_probability(train_df, features, col("cancelled"))

    holdout_items = _get_labelled_items(events).where(col("event_ts") >= cutoff)
    return lookup_join(holdout_items, user_stats, ["user_id"], "left").select(
        *ITEM_KEY, "cancelled", probability.alias("probability")
    )


def _get_labelled_items(events: DataFrame) -> DataFrame:
    """Return paid or cancelled items with exactly one created event, with that event's values and their label."""
    is_created = col("status") == "created"
    creation_columns = ("user_id", "price", "quantity", "total", "event_ts")
    return (
        events.where(
            all_not_null(*ITEM_KEY, "event_ts")
            & col("status").isin("created", "paid", "cancelled")
        )
        .groupBy(*ITEM_KEY)
        .agg(
            ((count_if(is_created) == 1) & bool_or(~is_created)).alias("decided"),
            bool_or(col("status") == "cancelled").alias("cancelled"),
            *(
                F.max(when(is_created, col(name))).alias(name)
                for name in creation_columns
            ),
        )
        .where("decided")
        .drop("decided")
    )


def _user_excess_cancel_rate() -> Column:
    """Return a user's cancellation rate minus the expected rate, shrunk toward zero for users with few items."""
    excess_cancellations = col("user_cancelled") - EXPECTED_TRANSITION_RATES[
        "created", "cancelled"
    ] * col("user_items")
    return coalesce(
        excess_cancellations / (col("user_items") + _PRIOR_ITEM_COUNT), lit(0.0)
    )
