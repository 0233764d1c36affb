"""Check that every query with a reference SQL statement matches DuckDB's result for that statement."""

from __future__ import annotations

import pytest

from tests.comparing import assert_matches_sql
from tillstream import crosscheck
from tillstream.catalog import QUERIES

STATEMENTS = crosscheck.load_statements()

# Queries whose plan changes when keys are skewed or a join side is too large to broadcast.
SIZE_DEPENDENT = (
    "abandoned_carts",
    "action_funnel",
    "catalog_price_check_stream",
    "order_state_stream",
    "order_status_periods",
    "order_transition_rates",
    "order_transition_violations",
    "orders_sink_reconcile",
    "orders_upsert_ignored_changes",
    "page_transitions",
    "payment_sale_join_stream",
    "products_bought_together",
    "sale_last_page_attribution",
    "staff_model_audits",
    "user_sessions",
)


def test_every_statement_belongs_to_a_query():
    assert set(STATEMENTS) <= set(QUERIES)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_example_tables(spark, example_tables, name):
    exports_dir = str(example_tables / "sf0.01")
    assert_matches_sql(QUERIES[name](spark, exports_dir), name, exports_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_tables(spark, awkward_exports, name):
    assert_matches_sql(QUERIES[name](spark, awkward_exports), name, awkward_exports)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_with_large_table_plans(spark, awkward_exports, as_if_huge, name):
    assert_matches_sql(QUERIES[name](spark, awkward_exports), name, awkward_exports)
