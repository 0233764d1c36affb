"""Tests for user-defined models, forward-only changes and promotion. All rows and definitions are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.rows import at, frame, values
from tillstream import files, tables
from tillstream.cli import main
from tillstream.cli.options import AUDIT_FAILED, SUCCESS
from tillstream.plans.promotion import PromotionCandidate
from tillstream.plans.user_models import (
    UserModel,
    apply_forward_only_change,
    parse_models,
    run_due_days,
    run_models,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2020, 1, day) for day in (6, 7, 8))
DAILY = UserModel(
    "daily",
    "by_day",
    "SELECT day, amount FROM payments",
    day_column="day",
    not_null=["amount"],
)
TOTAL = UserModel(
    "total",
    "full",
    "SELECT sum(amount) AS amount FROM daily",
    forbid={"solvent": "amount < 0"},
)


def make_payment_readers(spark, *rows):
    return {"payments": lambda: frame(spark, "day date, amount bigint", rows)}


def test_run_overwrites_only_its_date_range_and_failed_audit_blocks_publish(
    spark, warehouse
):
    def run(start_date, end_date, *rows):
        failed_audits = run_models(
            warehouse,
            [DAILY, TOTAL],
            start_date,
            end_date,
            make_payment_readers(spark, *rows),
        )
        return (
            failed_audits,
            values(warehouse.read("daily")),
            values(warehouse.read("total")),
        )

    run(MONDAY, WEDNESDAY, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 4))
    expected = [(MONDAY, 1), (WEDNESDAY, 8)], [(9,)]
    assert run(TUESDAY, WEDNESDAY, (MONDAY, 100), (WEDNESDAY, 8), (None, 100)) == (
        [],
        *expected,
    )
    assert run(TUESDAY, TUESDAY, (TUESDAY, -10)) == (["total.solvent"], *expected)
    assert values(warehouse.read("total_offenders")) == [("solvent", -1, 1)]


def test_scheduled_run_builds_due_days_and_lookback_window(spark, warehouse):
    def run(run_date, *rows):
        failed_audits = run_due_days(
            warehouse,
            [DAILY, TOTAL],
            MONDAY,
            run_date,
            1,
            make_payment_readers(spark, *rows),
        )
        return failed_audits, values(warehouse.read("daily"))

    sunday = date(2020, 1, 5)
    thursday = date(2020, 1, 9)
    stored_rows = [(MONDAY, 1), (TUESDAY, 2)]
    assert run(WEDNESDAY, (sunday, 9), *stored_rows, (WEDNESDAY, 9)) == (
        [],
        stored_rows,
    )
    assert run(WEDNESDAY, (TUESDAY, 9)) == ([], stored_rows)
    assert run(thursday, (WEDNESDAY, -9)) == (["total.solvent"], stored_rows)
    late_rows = [(TUESDAY, 20), (WEDNESDAY, 30)]
    assert run(thursday, (MONDAY, 10), *late_rows) == ([], [(MONDAY, 1), *late_rows])
    assert values(warehouse.read("total")) == [(51,)]
    assert values(warehouse.read("finished_days")) == [
        ("daily", MONDAY, TUESDAY),
        ("daily", WEDNESDAY, WEDNESDAY),
    ]


def test_grain_uniqueness_audit_includes_partitions_from_earlier_runs(spark, warehouse):
    model = replace(DAILY, grain=["amount"])
    sources = make_payment_readers(spark, (MONDAY, 1), (TUESDAY, 1))
    assert run_models(warehouse, [model], MONDAY, MONDAY, sources) == []
    assert run_models(warehouse, [model], TUESDAY, TUESDAY, sources) == [
        "daily.unique_grain"
    ]


def test_seed_is_parsed_with_declared_types(warehouse, tmp_path):
    columns = {
        "name": "string",
        "open": "boolean",
        "price": "decimal(10,2)",
        "since": "timestamp",
        "size": "int",
    }
    (tmp_path / "shops.csv").write_text(
        f'{",".join(columns)}\n"A, ""B""",TRUE,1.005,2026-04-13T10:00,"3"\n c,,,,\n'
    )
    seed = UserModel("shops", "seed", columns=columns, path=str(tmp_path / "shops.csv"))
    run_models(warehouse, [seed], MONDAY, MONDAY)
    expected = [
        (" c", None, None, None, None),
        ('A, "B"', True, Decimal("1.01"), at("10:00"), 3),
    ]
    assert values(warehouse.read("shops")) == expected
    with pytest.raises(ValueError, match="d,maybe"):
        run_models(
            warehouse, [replace(seed, path=None, csv="d,maybe,,,")], MONDAY, MONDAY
        )


@pytest.mark.parametrize(
    ("definition", "complaint"),
    [
        ('[a]\nkind = "view"', "one of"),
        ('[a]\nkind = "by_day"\nsql = "x"', "day_column"),
        ('["../a"]\nkind = "full"', "name"),
    ],
)
def test_rejects_invalid_model_definitions(definition, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_models(definition)


def test_forward_only_change_preserves_historical_files_and_is_idempotent(
    spark, warehouse
):
    sources = make_payment_readers(spark, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3))
    run_models(warehouse, [DAILY], MONDAY, TUESDAY, sources)
    historical_files = [
        path for path in warehouse.read("daily").inputFiles() if str(MONDAY) in path
    ]
    updated_model = replace(
        DAILY, sql="SELECT day, amount, 2 * amount AS doubled FROM payments"
    )
    for _ in range(2):
        apply_forward_only_change(warehouse, updated_model, TUESDAY, WEDNESDAY, sources)
        assert values(warehouse.read("daily")) == [(MONDAY, 1, None), (TUESDAY, 2, 4)]
    assert set(historical_files) < set(warehouse.read("daily").inputFiles())


def test_promotion_atomically_switches_all_tables_to_audited_files(
    spark, warehouse, tmp_path, monkeypatch
):
    def build_candidate(amount):
        sources = make_payment_readers(spark, (MONDAY, amount))
        return PromotionCandidate.build(
            warehouse, str(tmp_path / "dev"), [DAILY, TOTAL], MONDAY, MONDAY, sources
        )

    def read_prod_amounts():
        return [values(warehouse.read(name), "amount") for name in ("daily", "total")]

    def fail(*_):
        raise OSError("made-up failure")

    run_models(
        warehouse,
        [DAILY, TOTAL],
        MONDAY,
        MONDAY,
        make_payment_readers(spark, (MONDAY, 1)),
    )
    assert build_candidate(-5).promote() == ["total.solvent"]
    valid_candidate = build_candidate(2)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(files, "create_text", fail)
        valid_candidate.promote()
    assert read_prod_amounts() == [[(1,)], [(1,)]]
    assert values(valid_candidate.diff(TOTAL), "amount", "change") == [
        (1, "removed"),
        (2, "added"),
    ]
    assert valid_candidate.promote() == []
    build_candidate(3)
    assert read_prod_amounts() == [[(2,)], [(2,)]]
    assert (
        warehouse.read("daily").inputFiles()
        == valid_candidate.built.read("daily").inputFiles()
    )


def test_user_model_cli_commands(spark, warehouse, tmp_path, capsys):
    def run(command, select_list, *extra_args):
        models_path = tmp_path / "models.toml"
        models_path.write_text(
            f'[items]\nkind = "by_day"\nday_column = "event_date"\nforbid = {{ negative = "item_id < 0" }}\n'
            f'sql = "SELECT event_date, {select_list} FROM seed_model"'
        )
        return main(
            [
                command,
                str(models_path),
                "--warehouse",
                warehouse.root,
                *map(str, extra_args),
            ]
        )

    seed = warehouse.table(tables.SEED_MODEL)
    seed.replace(frame(spark, seed.spec.schema, [(1, 5, MONDAY), (2, 6, TUESDAY)]))
    date_args = "--first", MONDAY, "--last", TUESDAY
    assert run("run-own-models", "-item_id AS item_id", *date_args) == AUDIT_FAILED
    assert run("promote", "item_id", *date_args, "--dev", tmp_path / "dev") == SUCCESS
    assert "items: {'added': 2}" in capsys.readouterr().out
    assert (
        run(
            "change-forward", "item_id, id", "--first", TUESDAY, "--run-date", WEDNESDAY
        )
        == SUCCESS
    )
    assert values(warehouse.readers()["items"]()) == [
        (MONDAY, 5, None),
        (TUESDAY, 6, 2),
    ]
    assert (
        run(
            "refresh-own-models",
            "item_id, id",
            "--model-start",
            MONDAY,
            "--run-date",
            WEDNESDAY,
        )
        == SUCCESS
    )
    assert values(warehouse.readers()["items"]()) == [(MONDAY, 5, 1), (TUESDAY, 6, 2)]
