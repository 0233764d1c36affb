"""Order item status transition reports. `events` are rows of the orders table."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tillstream.events import status_transitions
from tillstream.functions import utc
from tillstream.functions.conditions import all_not_null
from tillstream.operators.sequences import exact_quantiles, sum_over_key
from tillstream.shop import (
    EXPECTED_TRANSITION_RATES,
    FINAL_STATUSES,
    ITEM_KEY,
    OPEN_STATUSES,
)

# Maps each fulfilment stage to its start and end statuses.
STAGES = {
    "payment": ("created", "paid"),
    "shipping": ("paid", "shipped"),
    "delivery": ("shipped", "delivered"),
}


def find_transition_violations(events: DataFrame) -> DataFrame:
    """Return events with an invalid status transition. An item's first status must be `created`."""
    prev_status = col("previous_status")
    status = col("status")
    is_invalid = when(prev_status.isNull(), status != "created").otherwise(
        _expected_transition_rate(prev_status, status) == 0
    )
    violations = _moves(events).where(is_invalid)
    return violations.select(
        "order_id", *ITEM_KEY, "event_ts", "previous_status", "status", "ambiguous"
    )


def transition_rates(events: DataFrame) -> DataFrame:
    """Return observed and expected rates for each status transition, excluding items created more than once."""
    return (
        _moves(events)
        .where(~col("ambiguous") & all_not_null("previous_status"))
        .groupBy(
            col("previous_status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(F.count("*").alias("moves"))
        # Each window partition has only one row per target status.
        .withColumn(
            "share",
            col("moves") / F.sum("moves").over(Window.partitionBy("from_status")),
        )
        .withColumn(
            "expected_share",
            _expected_transition_rate(col("from_status"), col("to_status")),
        )
    )


def stage_durations(events: DataFrame) -> DataFrame:
    """Compute exact duration percentiles in seconds, grouped by stage and the week in which it ended."""
    stage_statuses = list(
        dict.fromkeys(status for bounds in STAGES.values() for status in bounds)
    )
    status_timestamps = (
        events.where(all_not_null(*ITEM_KEY) & col("status").isin(stage_statuses))
        .groupBy(*ITEM_KEY)
        .agg(
            *(
                F.min(when(col("status") == name, col("event_ts"))).alias(name)
                for name in stage_statuses
            )
        )
    )
    stages = (
        struct(
            lit(stage).alias("stage"),
            utc.week_start(end).alias("week_start"),
            utc.floor_div(
                utc.micros_between(start, end), utc.to_micros(utc.SECOND)
            ).alias("seconds"),
        )
        for stage, (start, end) in STAGES.items()
    )
    durations = status_timestamps.select(inline(array(*stages))).where(
        col("seconds") >= 0
    )
    quantile_levels = {
        "p50_seconds": Fraction(1, 2),
        "p95_seconds": Fraction(95, 100),
        "max_seconds": Fraction(1),
    }
    percentiles = exact_quantiles(
        durations, ["stage", "week_start"], "seconds", quantile_levels
    )
    return percentiles.withColumnRenamed("row_count", "item_count")


def outcome_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability of reaching each final status from each open status, based on observed transitions.

    The transition counts form a Markov chain, stored in one row with a weight per pair of statuses. Open statuses
    are eliminated one at a time by redistributing incoming weight over their outgoing transitions. This solves
    cycles exactly and keeps unreachable outcomes at exactly zero.
    """
    statuses = (*OPEN_STATUSES, *FINAL_STATUSES)
    prev_status = col("previous_status")
    status = col("status")
    transitions = (
        status_transitions(events.where(status.isin(*statuses)))
        .rows.groupBy(prev_status, status)
        .count()
    )

    def build_weights(source: str) -> Column:
        """Build an array with one weight per target status, plus a last one for items stuck in an open status."""
        counts = (
            F.sum(when((prev_status == source) & (status == target), col("count")))
            for target in statuses
        )
        return array(*(coalesce(count, lit(0.0)) for count in counts), lit(0.0)).alias(
            source
        )

    matrix = transitions.agg(*map(build_weights, OPEN_STATUSES))
    for status_index, open_status in enumerate(OPEN_STATUSES):
        matrix = _eliminate_state(
            matrix, open_status, status_index, stuck=len(statuses)
        )
    results = (
        struct(
            lit(source).alias("status"),
            lit(outcome).alias("outcome"),
            col(source)[statuses.index(outcome)].alias("probability"),
        )
        for source in OPEN_STATUSES
        for outcome in FINAL_STATUSES
    )
    return matrix.select(inline(array(*results)))


def _eliminate_state(
    matrix: DataFrame, status: str, status_index: int, stuck: int
) -> DataFrame:
    """Normalise the weights of `status` to exit probabilities and redistribute its incoming weight over them."""
    exit_weights = transform(
        status, lambda weight, i: when(i == status_index, 0.0).otherwise(weight)
    )
    total = aggregate(status, lit(0.0), lambda acc, weight: acc + weight)
    exit_probabilities = transform(
        status,
        lambda weight, i: when(total > 0, weight / total).otherwise(
            (i == stuck).cast("double")
        ),
    )

    def redistribute_weights(source: str) -> Column:
        incoming = col(source)[status_index]
        return transform(
            source,
            lambda weight, i: when(i == status_index, 0.0).otherwise(
                weight + incoming * get(status, i)
            ),
        )

    updated_weights = {
        source: redistribute_weights(source)
        for source in matrix.columns
        if source != status
    }
    return (
        matrix.withColumn(status, exit_weights)
        .withColumn(status, exit_probabilities)
        .withColumns(updated_weights)
    )


def _moves(events: DataFrame) -> DataFrame:
    """Return status transitions. Items created more than once are `ambiguous` because they mix order lines."""
    transitions = status_transitions(
        events, creations=sum_over_key((col("status") == "created").cast("int"))
    )
    return transitions.rows.withColumn("ambiguous", col("creations") > 1)


def _expected_transition_rate(from_status: Column, to_status: Column) -> Column:
    """Return the expected rate of a status transition, or zero if it is invalid."""
    rates = (
        when((from_status == a) & (to_status == b), rate)
        for (a, b), rate in EXPECTED_TRANSITION_RATES.items()
    )
    return coalesce(*rates, lit(0.0))
