"""User metrics across page activity, sales and orders: exact counts and estimates from mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    when,
)

from tillstream.events import deduplicate_sales
from tillstream.functions import money, utc
from tillstream.functions.conditions import all_not_null
from tillstream.operators.unions import union_all, union_with_label

# A theta sketch keeps the 2 ** 13 smallest hashes: at most 64 KB, about 1% error, and independent of row order.
SKETCH_PRECISION = 13


def summarize_user_activity(
    logs: DataFrame, sales: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one activity summary row per user. Each source is aggregated separately to avoid fan-out."""

    def aggregate_by_user(df: DataFrame, *metrics: Column) -> DataFrame:
        time_bounds = F.min("event_ts").alias("first_seen"), F.max("event_ts").alias(
            "last_seen"
        )
        return (
            df.where(all_not_null("user_id"))
            .groupBy("user_id")
            .agg(*metrics, *time_bounds)
        )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0)).alias(name)

    payments = count_if(col("action") == "payment").alias("payments")
    unique_sales = deduplicate_sales(sales, "user_id", "amount", "event_ts")
    return (
        union_all(
            aggregate_by_user(
                logs.distinct(), count("*").alias("log_events"), payments
            ),
            aggregate_by_user(
                unique_sales,
                count("*").alias("sale_count"),
                F.sum("amount").alias("revenue"),
            ),
            aggregate_by_user(
                orders, count_distinct("order_number").alias("order_count")
            ),
        )
        .groupBy("user_id")
        .agg(
            *map(sum_or_zero, ["log_events", "payments", "sale_count"]),
            money.total("revenue").alias("revenue"),
            sum_or_zero("order_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def weekly_retention(logs: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    user_weeks = logs.where(all_not_null("user_id", "event_ts")).select(
        "user_id", utc.week_start("event_ts").alias("week")
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    # Both windows have at most one row per calendar week per partition. A cohort's active count peaks in week 0.
    return (
        user_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def rolling_active_users(
    sources: Sequence[DataFrame], window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact active user counts over trailing windows of `window_sizes` days, for each day with activity.

    Each active day adds +1 for the user, then -1 when the window expires or the user is next active, whichever
    comes first. A running sum of these deltas avoids a distinct count per window.
    """
    activity = union_all(
        *(
            df.where(all_not_null("user_id", "event_ts")).select("user_id", "event_ts")
            for df in sources
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    visits = (
        activity.select("user_id", utc.to_utc_date("event_ts").alias("day"))
        .distinct()
        .select(
            "day",
            lag("day").over(user_window).isNull().alias("is_first"),
            least(
                datediff(lead("day").over(user_window), "day"), lit(max(window_sizes))
            ).alias("days_to_next"),
        )
        .groupBy("day", "days_to_next")
        .agg(count("*").alias("users"), count_if("is_first").alias("new_users"))
    )
    # Span 0 marks the positive delta on the active day itself.
    span, users = col("span"), col("users")
    deltas = (
        visits.withColumn("span", explode(lit([0, *window_sizes])))
        .groupBy(date_add("day", least(span, "days_to_next")).alias("activity_date"))
        .agg(
            *(
                F.sum(when(span == 0, users).when(span == days, -users)).alias(
                    f"users_{days}d"
                )
                for days in window_sizes
            ),
            F.sum(when(span == 0, col("new_users"))).alias("new_users"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per day.
    running_window = Window.orderBy("activity_date")
    running_counts = {
        f"users_{days}d": F.sum(f"users_{days}d").over(running_window)
        for days in window_sizes
    }
    return deltas.withColumns(running_counts).where(all_not_null("new_users"))


def build_daily_page_sketches(logs: DataFrame) -> DataFrame:
    """Return the event count and a bounded-size theta sketch of `users` per day and page."""
    return (
        logs.where(all_not_null("user_id", "event_ts"))
        .groupBy(utc.to_utc_date("event_ts").alias("event_date"), "page")
        .agg(count("*").alias("events"), _user_sketch().alias("users"))
    )


def estimate_page_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and weekly distinct users per page, using only the output of `build_daily_page_sketches`."""
    periods = daily_sketches.withColumns(
        {"day": col("event_date"), "week": trunc("event_date", "week")}
    )
    return (
        periods.unpivot(
            ["page", "events", "users"], ["day", "week"], "grain", "period_start"
        )
        .groupBy("grain", "period_start", "page")
        .agg(
            F.sum("events").alias("events"),
            theta_sketch_estimate(theta_union_agg("users", SKETCH_PRECISION)).alias(
                "approx_users"
            ),
        )
    )


def estimate_weekly_overlap(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate weekly distinct users in the union and intersection of each pair of named sources."""
    events = union_with_label(
        "source",
        {name: df.select("user_id", "event_ts") for name, df in sources.items()},
    )
    sketches = (
        events.where(all_not_null("user_id", "event_ts"))
        .groupBy(utc.week_start("event_ts").alias("week_start"), "source")
        .agg(_user_sketch().alias("users"))
        .groupBy("week_start")
        .pivot("source", list(sources))
        .agg(first("users"))
    )

    def estimate_overlap(a: str, b: str) -> Column:
        union_size = theta_sketch_estimate(theta_union(a, b, SKETCH_PRECISION))
        intersection_size = least(
            theta_sketch_estimate(theta_intersection(a, b)), union_size
        )
        source_cols = lit(a).alias("source_a"), lit(b).alias("source_b")
        return struct(
            *source_cols,
            union_size.alias("approx_either"),
            intersection_size.alias("approx_both"),
        )

    pairs = (estimate_overlap(a, b) for a, b in combinations(sorted(sources), 2))
    return sketches.select("week_start", inline(array(*pairs))).where(
        all_not_null("approx_either")
    )


def _user_sketch() -> Column:
    return theta_sketch_agg("user_id", SKETCH_PRECISION)
