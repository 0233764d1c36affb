"""Tests that compare sketch estimates with exact results, and outcome probabilities with a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from tests.comparing import connect_duckdb
from tests.rows import at, frame, values
from tillstream import crosscheck
from tillstream.operators.profiles import find_frequent_values
from tillstream.reports import audiences, order_flow, queries, topics
from tillstream.shop import FINAL_STATUSES, OPEN_STATUSES


@pytest.fixture(params=["example", "awkward"])
def exports(request, example_tables, awkward_exports):
    return (
        awkward_exports
        if request.param == "awkward"
        else str(example_tables / "sf0.01")
    )


def run_reference_sql(exports, statement):
    return (
        connect_duckdb(exports)
        .sql(crosscheck.prepend_shared_definitions(statement))
        .fetchall()
    )


def make_visits(spark, start_user_id, end_user_id):
    users = spark.range(start_user_id, end_user_id).toDF("user_id")
    return users.withColumns({"event_ts": lit(at("10:00")), "page": lit("home")})


def test_page_users(spark, exports):
    statement = """
        SELECT grain, date_trunc(grain, event_ts)::DATE, page, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week']) AS grain FROM log_history)
        WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
        GROUP BY ALL ORDER BY ALL NULLS FIRST
    """
    expected = [
        (*row, pytest.approx(users, rel=0.05))
        for *row, users in run_reference_sql(exports, statement)
    ]
    assert values(queries.approx_page_users(spark, exports)) == expected


def test_audience_overlap(spark, exports):
    statement = """
        WITH audiences AS (
            SELECT source, date_trunc('week', event_ts)::DATE AS week, list(DISTINCT user_id) AS users
            FROM (SELECT 'logs' AS source, user_id, event_ts FROM log_history
                  UNION ALL SELECT 'orders', user_id, event_ts FROM order_history
                  UNION ALL SELECT 'sales', user_id, event_ts FROM sale_history)
            WHERE user_id IS NOT NULL GROUP BY ALL)
        SELECT a.week, a.source, b.source, list_unique(a.users || b.users), len(list_intersect(a.users, b.users))
        FROM audiences a JOIN audiences b ON a.week = b.week AND a.source < b.source ORDER BY ALL
    """
    expected = [
        (
            *key,
            pytest.approx(union_size, rel=0.05),
            pytest.approx(intersection_size, abs=0.05 * union_size),
        )
        for *key, union_size, intersection_size in run_reference_sql(exports, statement)
    ]
    assert values(queries.approx_audience_overlap(spark, exports)) == expected


def test_user_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    logs = make_visits(spark, 0, 300_000)
    sketches, dup_sketches = (
        audiences.build_daily_page_sketches(df)
        for df in (logs, logs.union(logs).repartition(3))
    )
    assert sketches.select(length("users")).first()[0] < 70_000
    estimates = values(audiences.estimate_page_users(sketches), "approx_users")
    assert estimates == [(pytest.approx(300_000, rel=0.04),)] * 2
    assert (
        values(audiences.estimate_page_users(dup_sketches), "approx_users") == estimates
    )

    overlap = audiences.estimate_weekly_overlap(
        {"a": logs, "b": make_visits(spark, 200_000, 400_000)}
    )
    expected = [
        (pytest.approx(400_000, abs=16_000), pytest.approx(100_000, abs=16_000))
    ]
    assert values(overlap, "approx_either", "approx_both") == expected


def assert_quantiles(stats, sorted_lags):
    count, *estimates, max_lag = stats
    assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
        min_rank = math.floor((quantile - 0.002) * count)
        max_rank = math.ceil((quantile + 0.002) * count)
        assert (
            sorted_lags[max(min_rank, 1) - 1]
            <= estimate
            <= sorted_lags[min(max_rank, count) - 1]
        )


def test_arrival_lags(spark, exports):
    statement = """
        SELECT topic, broker_ts::DATE, list_sort(list(epoch_us(broker_ts) - epoch_us(event_ts)))
        FROM all_messages WHERE event_ts IS NOT NULL GROUP BY ALL
    """
    lags = {
        (topic, day): sorted_lags
        for topic, day, sorted_lags in run_reference_sql(exports, statement)
    }
    for topic, day, *stats in values(
        queries.approx_arrival_lag_quantiles(spark, exports)
    ):
        assert_quantiles(stats, lags.pop((topic, day)))
    assert not lags


def test_arrival_lags_beyond_sketch_capacity(spark):
    ts_exprs = "timestamp_micros(-id) AS event_ts", "timestamp_micros(0) AS broker_ts"
    ((_, _, *stats),) = values(
        topics.estimate_arrival_lag_quantiles(
            spark.range(300_000).selectExpr("'logs' AS topic", *ts_exprs)
        )
    )
    assert_quantiles(stats, range(300_000))


def test_hot_keys(spark, exports):
    hot_keys = values(queries.approx_hot_keys(spark, exports))
    columns = [("log_history", "user_id")]
    columns += [
        (table, column)
        for table in ("sale_history", "order_history")
        for column in ("user_id", "product_id")
    ]
    for table, column in columns:
        counts = dict(
            run_reference_sql(
                exports,
                f"SELECT {column}, count(*) FROM {table} WHERE {column} NOTNULL GROUP BY 1",
            )
        )
        total = sum(counts.values())
        reported = {row[2]: row[3:] for row in hot_keys if row[:2] == (table, column)}
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
            reported
        )
        for key, stats in reported.items():
            assert counts[key] >= 0.008 * total
            assert stats == (pytest.approx(counts[key], abs=0.002 * total), total)


def test_hot_keys_beyond_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 1000 BETWEEN 1 AND 7 THEN -2 ELSE id END AS key"
    hot_keys = find_frequent_values(spark.range(500_000).selectExpr(key_expr), ["key"])
    assert values(hot_keys) == [("key", -1, pytest.approx(5000, abs=500), 500_000)]


def test_outcome_probabilities_match_transition_matrix_limit(spark, exports):
    statuses = [*OPEN_STATUSES, *FINAL_STATUSES]
    statement = f"""
        SELECT lag(status) OVER (PARTITION BY order_number, product_id ORDER BY event_ts, order_id), status
        FROM item_events WHERE status IN {tuple(statuses)}
    """
    transitions = np.diag([float(status in FINAL_STATUSES) for status in statuses])
    for from_status, to_status in run_reference_sql(exports, statement):
        if from_status in OPEN_STATUSES:
            transitions[statuses.index(from_status), statuses.index(to_status)] += 1
    limit_matrix = np.linalg.matrix_power(
        transitions / transitions.sum(axis=1, keepdims=True), 10_000
    )

    actual = values(queries.order_outcome_probabilities(spark, exports))
    assert len(actual) == 12
    for status, outcome, probability in actual:
        assert probability == pytest.approx(
            limit_matrix[statuses.index(status), statuses.index(outcome)], abs=1e-9
        )


@pytest.mark.parametrize(
    "dead_end", ["created paid", "created paid paid", "created paid shipped paid"]
)
def test_path_without_final_status_has_no_outcome(spark, dead_end):
    events = [
        (f"{item}-{step}", "ORD-1", item, status, at("10:00"))
        for item, status_path in enumerate(
            [dead_end, "created created cancelled delivered"]
        )
        for step, status in enumerate(status_path.split())
    ]
    schema = "order_id string, order_number string, product_id bigint, status string, event_ts timestamp"
    probabilities = order_flow.outcome_probabilities(frame(spark, schema, events))
    assert values(probabilities.where("NOT probability <=> 0")) == [
        ("created", "cancelled", 0.5)
    ]
