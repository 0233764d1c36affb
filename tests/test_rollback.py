"""Tests for rollbacks and completed interval tracking across promotions and rollbacks. All rows are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from tests.rows import frame, values
from tillstream import tables
from tillstream.cli import main
from tillstream.plans.chain import ModelChain
from tillstream.plans.promotion import PromotionCandidate
from tillstream.plans.queries import DISTINCT_ROWS_MODEL, ORDERS_PER_ITEM_MODEL
from tillstream.plans.user_models import UserModel, run_due_days
from tillstream.sinks.table import TableSpec
from tillstream.warehouse import Warehouse

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2020, 1, day) for day in (6, 7, 8, 9))


def test_rollback_reverts_one_promotion_at_a_time_without_copying(
    spark, warehouse, tmp_path, capsys
):
    def write_tables(target, version, *names):
        for name in names:
            target.table(TableSpec(name, "version int")).replace(
                frame(spark, "version int", [(version,)])
            )
        return target

    def promote(version, *names):
        warehouse.take_over(
            write_tables(
                Warehouse(spark, str(tmp_path / f"build-{version}")), version, *names
            ),
            names,
        )

    def read_prod_versions():
        return {
            name: read().first().version for name, read in warehouse.readers().items()
        }

    original_files = write_tables(warehouse, 0, "a").read("a").inputFiles()
    promote(1, "a", "b")
    promote(2, "a")
    assert (warehouse.roll_back(), read_prod_versions()) == (["a"], {"a": 1, "b": 1})
    promote(3, "b")
    assert (warehouse.roll_back(), read_prod_versions()) == (["b"], {"a": 1, "b": 1})
    main(["roll-back", "--warehouse", warehouse.root])
    assert "Rolled back: a, b" in capsys.readouterr().out
    assert (warehouse.roll_back(), read_prod_versions()) == ([], {"a": 0})
    assert warehouse.read("a").inputFiles() == original_files
    with pytest.raises(SystemExit):
        main(["roll-back", "--warehouse", warehouse.root])


def test_next_run_backfills_missing_days_after_promotion_or_rollback(
    spark, warehouse, tmp_path
):
    old_model = UserModel(
        "daily", "by_day", "SELECT day, amount FROM payments", day_column="day"
    )
    new_model = replace(old_model, sql="SELECT day, -amount AS amount FROM payments")

    def make_sources(amount):
        rows = [(day, amount) for day in (MONDAY, TUESDAY, WEDNESDAY)]
        return {"payments": lambda: frame(spark, "day date, amount bigint", rows)}

    def run(model, run_date, amount):
        run_due_days(warehouse, [model], MONDAY, run_date, sources=make_sources(amount))
        return [amount for _, amount in values(warehouse.read("daily"))]

    assert run(old_model, WEDNESDAY, 1) == [1, 1]
    PromotionCandidate.build(
        warehouse, str(tmp_path / "dev"), [new_model], TUESDAY, TUESDAY, make_sources(2)
    ).promote()
    assert run(new_model, WEDNESDAY, 3) == [-3, -2]
    assert run(new_model, THURSDAY, 4) == [-3, -2, -4]
    warehouse.roll_back()
    assert run(old_model, THURSDAY, 5) == [1, 1, 5]


def test_model_chain_backfills_missing_days_after_promotion(spark, warehouse, tmp_path):
    seed = warehouse.table(tables.SEED_MODEL)
    seed.replace(frame(spark, seed.spec.schema, [(1, 5, MONDAY), (2, 5, TUESDAY)]))
    ModelChain(warehouse, MONDAY).run(WEDNESDAY)
    PromotionCandidate.build(
        warehouse,
        str(tmp_path / "dev"),
        [DISTINCT_ROWS_MODEL, ORDERS_PER_ITEM_MODEL],
        MONDAY,
        MONDAY,
    ).promote()
    ModelChain(warehouse, MONDAY).run(WEDNESDAY)
    assert values(warehouse.read("full_model")) == [(5, 2, MONDAY)]
