"""Tests for the physical plan properties that reports need to scale to large tables."""

from __future__ import annotations

import re

import pytest

from tillstream.catalog import REPORTS
from tillstream.sources.exports import read_decoded
from tillstream.sources.topics import ORDERS


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    ("name", "columns", "pushed_filter"),
    [
        (
            "order_total_reconcile",
            "order_number quantity price status total",
            "EqualTo(status,created)",
        ),
        (
            "net_revenue_daily",
            "quantity price status event_ts",
            "In(status, [lost,paid,refunded])",
        ),
        (
            "order_transition_rates",
            "order_id order_number product_id status event_ts",
            "IsNotNull(event_ts)",
        ),
        ("hourly_traffic_anomalies", "action event_ts", "GreaterThanOrEqual(event_ts"),
        ("weekly_retention", "user_id event_ts", "IsNotNull(user_id)"),
    ],
)
def test_report_scans_once_with_pruning_and_pushdown(
    spark, awkward_exports, plan_of, name, columns, pushed_filter
):
    plan = plan_of(REPORTS[name](spark, awkward_exports))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert pushed_filter in re.search("PushedFilters: .*", plan).group()


def test_offset_checks_never_read_payloads(spark, awkward_exports, plan_of):
    for name in ("topic_offset_gaps", "sales_sink_reconcile"):
        assert "payload" not in plan_of(REPORTS[name](spark, awkward_exports))


def test_filtered_payload_is_parsed_once_without_python_udfs(
    spark, awkward_exports, plan_of
):
    paid_df = read_decoded(spark, awkward_exports, ORDERS).where(
        "status = 'paid' AND event_ts IS NOT NULL AND price > 0"
    )
    plan = plan_of(paid_df)
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["user_sessions", "order_transition_violations"])
def test_unskewed_keys_need_one_shuffle(spark, awkward_exports, plan_of, name):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                plan_of(REPORTS[name](spark, awkward_exports)),
                re.MULTILINE,
            )
        )
        == 1
    )


def test_funnel_scans_and_shuffles_events_once(spark, awkward_exports, plan_of):
    plan = plan_of(REPORTS["action_funnel"](spark, awkward_exports))
    assert plan.count("ReadSchema") == 1
    assert re.findall(r"hashpartitioning\((\w+?)#", plan) == ["user_id", "funnel_date"]
