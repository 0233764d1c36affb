"""Test the sales, traffic and audience reports against hand-computed results. All test data is synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.rows import at, make_exports, values
from tillstream.reports import queries


def sale(product=1, amount=None, time=None, user=1, **overrides):
    decimal_amount = None if amount is None else Decimal(amount)
    return {
        "product_id": product,
        "amount": decimal_amount,
        "event_ts": time and at(time),
        "user_id": user,
        **overrides,
    }


def log(time, action="page_view", page=None, user=1, log_id=None):
    return log_id, user, action, page, time and at(time)


@pytest.fixture
def report(spark):
    def run_report(query, sales=(), logs=(), **other_tables):
        sale_rows = (
            {
                "sale_id": str(offset),
                "kafka_partition": 0,
                "kafka_offset": offset,
                **row,
            }
            for offset, row in enumerate(sales)
        )
        return values(
            query(
                spark,
                make_exports(
                    spark, sale_history=sale_rows, log_history=logs, **other_tables
                ),
            )
        )

    return run_report


def test_product_summary_deduplicates_sales_and_ranks_unsold_and_unlisted_products(
    report,
):
    sales = [
        sale(3, 5, "10:00"),
        sale(3, 99, sale_id="0"),
        sale(2, 5, user=None),
        sale(2),
    ]
    assert report(
        queries.product_sales_summary,
        sales,
        product_prices=[(1, Decimal(7)), (3, Decimal(5))],
    ) == [
        (1, 7, 0, 0, 0, None, 3, 10),
        (2, None, 2, 1, 5, None, 1, 5),
        (3, 5, 1, 1, 5, date(2026, 4, 13), 2, 10),
    ]


def test_previous_rank_can_exceed_ten_and_uses_only_prior_day(report):
    sales = [sale(product, 1, "2026-04-01 23:59") for product in range(1, 12)]
    sales += [sale(11, 1, "2026-04-02 00:00"), sale(11, 1, "2026-04-04 00:00")]
    expected_first_day = [
        (date(2026, 4, 1), rank, rank, 1, 1, None) for rank in range(1, 11)
    ]
    expected_later_days = [
        (date(2026, 4, 2), 1, 11, 1, 1, 11),
        (date(2026, 4, 4), 1, 11, 1, 1, None),
    ]
    assert (
        report(queries.top_products_daily, sales)
        == expected_first_day + expected_later_days
    )


def test_tied_users_get_equal_rfm_scores(report):
    sales = [sale(1, 1, "2026-04-12 23:59", user) for user in (1, 2)] + [
        sale(1, 4, "2026-04-03 00:00", 3)
    ] * 2
    expected = [(1, 1, 1, 1, 2, 1, 1), (2, 1, 1, 1, 2, 1, 1), (3, 10, 2, 8, 1, 4, 4)]
    assert (
        report(queries.user_rfm_scores, [*sales, sale(1, 50, "2026-04-13 00:00", 4)])
        == expected
    )


def test_one_hour_attribution_window_is_inclusive(report):
    logs = [
        log("10:00", page="home"),
        log("10:00", page="cart"),
        log("10:30"),
        log("10:30", "payment", "checkout"),
    ]
    sales = [
        sale(time=time)
        for time in ("09:59:59.999999", "10:00", "11:00", "11:00:00.000001", None)
    ]
    attributed = report(queries.sale_last_page_attribution, sales, logs)
    assert [page for _, _, _, page, _ in attributed] == [
        None,
        "cart",
        "cart",
        None,
        None,
    ]


VISITS = [
    *[log("2026-04-12 23:45", page="home")] * 2,
    log("00:15", "payment", "cart"),
    log("00:45:00.000001", page="profile"),
    log("00:45:00.000001", page="home", log_id="after the null id"),
]


def test_gap_of_exactly_30_minutes_does_not_end_session(report):
    assert report(queries.user_sessions, logs=VISITS) == [
        (1, at("2026-04-12 23:45"), at("00:15"), 2, "home", "cart", True),
        (1, at("00:45:00.000001"), at("00:45:00.000001"), 2, "profile", "home", False),
    ]
    expected_transitions = [
        ("home", "cart", 1, 1, 1.0, 1800.0),
        ("profile", "home", 1, 1, 1.0, 0.0),
    ]
    assert report(queries.page_transitions, logs=VISITS) == expected_transitions


def test_funnel_steps_must_be_strictly_ordered_within_same_day(report):
    times_by_user = {
        1: ("10:00", "10:01", "10:02", "10:03"),
        2: ("10:00", "10:00", "10:02", "10:03"),
        3: ("23:57", "23:58", "23:59", "2026-04-14 00:00"),
    }
    actions = "page_view", "add_to_cart", "checkout", "payment"
    logs = [
        log(time, action, user=user)
        for user, times in times_by_user.items()
        for time, action in zip(times, actions)
    ]
    assert report(queries.action_funnel, logs=logs * 2) == [
        (date(2026, 4, 13), 3, 2, 2, 1)
    ]


def test_cart_paid_after_exactly_24_hours_is_not_abandoned(report):
    payment_times = [
        "2026-04-01 10:00",
        "2026-04-02 10:00",
        "2026-04-02 10:00:00.000001",
        "2026-04-01 09:59",
    ]
    logs = [log("2026-04-01 10:00", "add_to_cart", user=user) for user in range(4)] * 2
    logs += [log(time, "payment", user=user) for user, time in enumerate(payment_times)]
    abandoned = report(
        queries.abandoned_carts,
        logs=[*logs, log("2026-04-12 00:00", "add_to_cart", user=9)],
    )
    assert abandoned == [
        (user, date(2026, 4, 1), 1, at("2026-04-01 10:00")) for user in (2, 3)
    ]


def test_rollup_distinguishes_null_page_from_subtotal(report):
    rollup_rows = report(
        queries.log_metrics_rollup,
        logs=[log("10:59", "a"), log("11:00", "a", "p"), log(None)],
    )
    assert len(rollup_rows) == 14
    assert [row[2:] for row in rollup_rows if row[0] == "day"] == [
        (False, False, "a", None, 1),
        (False, False, "a", "p", 1),
        (False, True, "a", None, 2),
        (True, False, None, None, 1),
        (True, False, None, "p", 1),
        (True, True, None, None, 2),
    ]


def test_factor_of_three_anomaly_threshold_is_inclusive(spark):
    counts_by_action = {
        "spike": (6, 18),
        "high": (6, 17),
        "drop": (6, 2),
        "low": (6, 3),
        "rare": (4, 40),
        "gone": (5, 0),
    }
    logs = [
        log(f"2026-04-0{day} 10:00", action)
        for action, (baseline_count, current_count) in counts_by_action.items()
        for day in range(1, 9)
        for _ in range(current_count if day == 8 else baseline_count)
    ]
    anomalies_df = queries.hourly_traffic_anomalies(
        spark, make_exports(spark, log_history=logs), *[date(2026, 4, 8)] * 2
    )
    assert values(anomalies_df, "action", "kind") == [
        ("drop", "drop"),
        ("gone", "drop"),
        ("spike", "spike"),
    ]


def test_user_activity_summary_has_no_join_fan_out(report):
    orders = [
        {"user_id": 1, "order_number": order_number}
        for order_number in ("a", "a", "b", None)
    ] + [{"user_id": 2}]
    assert report(
        queries.user_activity_summary,
        [sale(1, 2, "12:00")] * 2,
        VISITS,
        order_history=orders,
    ) == [
        (1, 4, 1, 2, 4, 2, at("2026-04-12 23:45"), at("12:00")),
        (2, 0, 0, 0, 0, 0, None, None),
    ]


def test_retention_week_starts_on_monday_at_midnight(report):
    logs = [
        log("2026-04-12 23:59:59"),
        log("2026-04-13 00:00"),
        log("2026-04-06 00:00", user=2),
    ]
    cohort = date(2026, 4, 6)
    assert report(queries.weekly_retention, logs=logs) == [
        (cohort, 0, 2, 2, 1.0),
        (cohort, 1, 1, 2, 0.5),
    ]


def test_users_expire_from_rolling_windows_after_7_and_28_days(report):
    logs = [log(f"2026-03-{day:02} 12:00", user=day) for day in (1, 7, 8, 28)]
    counts = report(
        queries.rolling_active_users, [sale(time="2026-03-29 00:00", user=28)], logs
    )
    expected = [
        (1, 1, 1, 1, 1),
        (7, 1, 2, 2, 1),
        (8, 1, 2, 3, 1),
        (28, 1, 1, 4, 1),
        (29, 1, 1, 3, 0),
    ]
    assert [(day.day, *user_counts) for day, *user_counts in counts] == expected
