"""Tests for the model chain, its audits and diffs, and the daily sales model. All rows are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ParseException

from tests.rows import at, frame, values
from tillstream import tables
from tillstream.operators import audits
from tillstream.operators.diff import column_diff, row_diff
from tillstream.plans import models, sales
from tillstream.plans.adhoc import run_sql
from tillstream.plans.chain import ModelChain
from tillstream.plans.publish import write_audit_publish
from tillstream.sinks.manifest import Manifest

LINES = [
    "id,item_id,event_date",
    "10,5,2019-12-31",
    "11,5,2020-01-01",
    "12,6,2020-01-01",
    "13,5,2020-01-03",
]


def january(day):
    return date(2020, 1, day)


def load(chain, lines):
    chain.load_seed(
        frame(chain.warehouse.spark, "line_no bigint, line string", enumerate(lines))
    )


@pytest.fixture
def chain(warehouse):
    chain = ModelChain(warehouse)
    load(chain, [*LINES, "oops"])
    return chain


def test_orders_per_item_counts_distinct_ids(spark):
    rows = [
        (1, 1, None),
        (2, 1, None),
        (2, 1, None),
        (3, 2, None),
        (None, None, january(2)),
    ]
    order_counts = models.count_orders_per_item(
        frame(spark, tables.SEED_MODEL.schema, rows)
    )
    assert values(order_counts) == [(None, 0, january(2)), (1, 2, None), (2, 1, None)]


def test_run_builds_only_elapsed_days_and_rerun_writes_nothing(chain):
    assert chain.run(january(3)).published
    assert values(chain.full.read()) == [(5, 1, january(1)), (6, 1, january(1))]
    assert values(chain.ledger.read()) == [
        ("incremental_model", january(1), january(2))
    ]
    assert values(chain.warehouse.read("seed_bad_lines")) == [(5, "oops")]
    assert values(chain.backlog(january(5))) == [
        ("incremental_model", january(3), january(4), 2, 1)
    ]

    output_tables = chain.incremental, chain.ledger, chain.full
    original_manifests = [table.manifest() for table in output_tables]
    assert chain.run(january(3)).published
    assert [table.manifest() for table in output_tables] == original_manifests


def test_corrections_require_restatement(chain):
    chain.run(january(3))
    load(chain, ["14,7,2020-01-02", "13,5,2020-01-03"])
    chain.run(january(4))
    assert values(chain.incremental.read(), "id") == [(11,), (12,), (13,)]
    completed_intervals = values(chain.ledger.read())
    chain.restate(january(4))
    assert values(chain.full.read()) == [(5, 1, january(3)), (7, 1, january(2))]
    assert values(chain.ledger.read()) == completed_intervals


def test_overlapping_backfills_cover_range_without_duplicates(chain):
    chain.backfill(january(9), date(2019, 12, 1), january(2))
    chain.backfill(january(9), january(1), january(4))
    assert values(chain.incremental.read(), "id") == [(11,), (12,), (13,)]
    assert values(chain.backlog(january(9)), "first_day", "last_day") == [
        (january(5), january(8))
    ]


@pytest.mark.parametrize(
    "failing_table", ["incremental_model", "finished_days", "full_model"]
)
def test_rerun_recovers_from_partial_failure(chain, monkeypatch, failing_table):
    original_commit = Manifest.commit

    def fail_table_commit(manifest, session, path, *args):
        if path.endswith(failing_table):
            raise OSError("made-up failure")
        original_commit(manifest, session, path, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Manifest, "commit", fail_table_commit)
        chain.run(january(4))
    chain.run(january(4))
    assert values(chain.incremental.read(), "id") == [(11,), (12,), (13,)]
    assert values(chain.full.read(), "item_id", "num_orders") == [(5, 2), (6, 1)]


def test_failed_audit_preserves_published_model_until_data_is_fixed(chain):
    chain.run(january(2))
    load(chain, [*LINES, "20,-1,2020-01-02", "21,0,2020-01-02", "22,,2020-01-02"])
    for _ in range(2):
        build = chain.run(january(3))
        assert build.blocked_by == ("item_id_non_negative",)
    assert values(chain.warehouse.read("full_model_offenders"), "item_id") == [(-1,)]
    assert values(chain.full.read(), "item_id") == [(5,), (6,)]

    load(chain, [*LINES, "21,0,2020-01-02", "22,,2020-01-02"])
    assert chain.restate(january(3), january(2), january(2)).published
    assert values(chain.full.read(), "item_id") == [(None,), (0,), (5,), (6,)]


def test_all_staff_audits_run_and_any_failure_blocks_publish(spark, warehouse):
    valid_df = spark.sql(
        "SELECT * FROM VALUES (1, 'Ada', 0), (2, '', NULL) AS staff(id, name, salary)"
    )
    assert write_audit_publish(warehouse, models.STAFF, valid_df).published

    invalid_df = frame(
        spark,
        tables.STAFF_MODEL.schema,
        [(3, "Kim", -100), (None, "Lee", 1), (None, "Lee", 1)],
    )
    build = write_audit_publish(warehouse, models.STAFF, valid_df.union(invalid_df))
    assert values(build.offenders) == [
        ("not_null", None, "Lee", 1, 2),
        ("salary_non_negative", 3, "Kim", -100, 1),
        ("unique_values", None, "Lee", 1, 2),
    ]
    assert values(warehouse.read("staff_model")) == values(valid_df)


def test_unique_values_checks_each_column_and_unique_grain_checks_composite_key(spark):
    df = frame(spark, "a int, b int", [(1, 1), (1, 2), (3, None), (3, None), (4, 4)])
    assert values(audits.unique_values("a", "b").find(df)) == [
        (1, 1),
        (1, 2),
        (3, None),
        (3, None),
    ]
    assert values(audits.unique_grain("a", "b").find(df)) == [(3, None), (3, None)]


def test_row_diff_compares_multisets(spark):
    prod = frame(
        spark,
        "id int, item int",
        [(None, None), (1, 5), (1, 6), (2, 5), (2, 5), (2, 6), (3, 5)],
    )
    dev = frame(
        spark,
        "id int, item int",
        [(None, None), (1, 6), (1, 5), (2, 5), (2, 6), (2, 6), (4, None)],
    )
    assert values(row_diff(prod, dev, ["id"])) == [
        (2, "changed", 3, 3, 5, 5),
        (3, "removed", 1, 0, 5, None),
        (4, "added", 0, 1, None, None),
    ]


def test_column_diff_reports_added_and_removed_columns(spark):
    prod = frame(
        spark, "id int, kept int, old int", [(None, None, 0), (1, 5, 0), (2, 5, 0)]
    )
    dev = frame(
        spark,
        "id int, kept int, new int",
        [(None, None, 0), (1, None, 0), (3, 5, 0), (4, 5, 0)],
    )
    assert values(column_diff(prod, dev, ["id"])) == [
        ("kept", "both", 1, 1, 1, 2),
        ("new", "dev_only", None, None, 1, 2),
        ("old", "prod_only", None, None, 1, 2),
    ]


def test_daily_sales_refresh_rewrites_only_partitions_with_new_sales(spark, warehouse):
    def make_sales(*records):
        rows = [
            {"sale_id": sale_id, "amount": Decimal(1), "event_ts": day and at(day)}
            for sale_id, day in records
        ]
        return frame(spark, tables.SALES.schema, rows)

    daily = warehouse.table(tables.DAILY_SALES)
    sales.refresh_daily_sales(
        warehouse, make_sales(("a", "2026-03-01"), ("b", "2026-03-02"))
    )
    original_files = daily.read(["2026-03-02"]).inputFiles()
    incoming_df = make_sales(
        ("b", "2026-03-03"),
        ("late", "2026-03-01"),
        ("untimed", None),
        (None, "2026-03-04"),
    )
    assert sales.refresh_daily_sales(warehouse, incoming_df) == ["2026-03-01"]
    assert sales.refresh_daily_sales(warehouse, incoming_df) == []
    assert values(daily.read(), "sale_date", "sale_count") == [
        (date(2026, 3, 1), 2),
        (date(2026, 3, 2), 1),
    ]
    assert daily.read(["2026-03-02"]).inputFiles() == original_files


def test_adhoc_sql_binds_parameters_and_is_read_only(spark):
    readers = {
        "pages": lambda: frame(
            spark, "page string", [["cart"], ["{home}"], ["' OR ''='"]]
        )
    }
    statement = "WITH hit AS (SELECT * FROM Pages WHERE page IN (:page, '{home}')) SELECT * FROM hit ORDER BY 1 DESC;"
    # The parameter simulates a SQL injection attempt.
    result_df = run_sql(spark, readers, statement, {"page": "' OR ''='"})
    assert [row.page for row in result_df.collect()] == ["{home}", "' OR ''='"]
    assert values(run_sql(spark, readers, "SELECT '{1}' -- no table")) == [("{1}",)]
    assert spark.catalog.listTables() == []
    with pytest.raises(ParseException):
        run_sql(spark, readers, "INSERT INTO pages VALUES ('x')")
