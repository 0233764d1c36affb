"""End-to-end CLI tests covering scheduler and analyst workflows. All test data is synthetic."""

from __future__ import annotations

import shlex
import sqlite3
from contextlib import closing
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql
from tests.rows import arrow_table, at, values
from tillstream import tables
from tillstream.catalog import QUERIES
from tillstream.cli import build_parser, main
from tillstream.cli.options import AUDIT_FAILED, SUCCESS
from tillstream.sources.topics import LOGS, SALES


@pytest.fixture
def run(warehouse):
    """Return a function that runs a CLI command against the test warehouse."""
    return lambda command: main([*shlex.split(command), "--warehouse", warehouse.root])


def test_stream_defaults_to_latest_offsets_and_ten_second_trigger():
    args = build_parser().parse_args(
        ["stream", "sales", "--warehouse", "shop", "--kafka", "broker.example:9092"]
    )
    assert (args.start, args.trigger_seconds, args.once) == ("latest", 10, False)


def test_describe_lists_every_query(capsys):
    assert main(["describe"]) == SUCCESS
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert main(["describe", "abandoned_carts"]) == SUCCESS
    assert "--param as_of=2026-04-13" in capsys.readouterr().out


def test_check_can_access_shared_directory(spark, capsys):
    assert main(["check"]) == SUCCESS
    assert "100 rows" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "stream price-check --exports folder",
        "run-models",
        "audit seed_model",
        "query sales_stream_append",
        "query abandoned_carts --param as_of=yesterday",
        "query abandoned_carts --param colour=red",
    ],
)
def test_rejects_invalid_argument_combinations(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2


def test_database_jobs_write_to_existing_tables_with_mapped_names(
    run, warehouse, feed, tmp_path
):
    (tmp_path / "warehouse").mkdir()
    with closing(sqlite3.connect(warehouse.path("database.sqlite"))) as connection:
        connection.execute(
            "CREATE TABLE activity (page text, action text, window_start, window_end, count bigint)"
        )
        for _ in range(2):
            feed.send(LOGS, {"action": "checkout", "timestamp": at("10:00")})
            rename_args = "--rename log_metrics=activity --rename cnt=count"
            run(
                f"stream log-metrics-to-database {rename_args} --exports {feed.folder} --start earliest --once"
            )
        assert connection.execute(
            "SELECT action, page, count FROM activity"
        ).fetchall() == [("checkout", None, 2)]


def test_backfill_restores_late_events_dropped_by_stream(run, warehouse, feed):
    for event_time in ("10:00", "09:00"):
        feed.send(LOGS, {"action": "checkout", "timestamp": at(event_time)})
        run(
            f"stream log-metrics log-archive --exports {feed.folder} --start earliest --once"
        )
    assert values(warehouse.read("log_metrics"), "window_start") == [(at("10:00"),)]
    assert run("backfill-metrics --first 2026-04-13 --last 2026-04-13") == SUCCESS
    assert run("compact log_metrics") == SUCCESS
    assert values(warehouse.read("log_metrics"), "window_start", "cnt") == [
        (at("09:00"), 1),
        (at("10:00"), 1),
    ]


def test_daily_models_aggregate_deduplicated_sales_from_topic(run, warehouse, feed):
    for sale_ids in ("ab", "bc", ""):
        feed.send(
            SALES,
            *(
                {"sale_id": sale_id, "amount": 2, "timestamp": at("10:00")}
                for sale_id in sale_ids
            ),
        )
        run(f"stream sales --exports {feed.folder} --start earliest --once")
        assert run("daily-sales") == SUCCESS
    assert run(f"daily-report --exports {feed.folder}") == SUCCESS
    for model in ("daily_sales", "daily_report"):
        assert values(warehouse.read(model), "sale_count", "revenue") == [(3, 6)]


def test_reports_and_sql_read_from_warehouse(
    spark, run, warehouse, awkward_exports, tmp_path, capsys
):
    run(f"import log_history order_history --exports {awkward_exports}")
    assert (
        run(f"query abandoned_carts --param as_of=2026-04-13 --output {tmp_path}/carts")
        == SUCCESS
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/carts"), "abandoned_carts", awkward_exports
    )
    assert run("status-periods") == SUCCESS
    run(
        "sql 'SELECT DISTINCT upper(status) FROM status_periods WHERE status LIKE :like' --param like=ship%"
    )
    assert "SHIPPED" in capsys.readouterr().out


def test_invalid_seed_is_previewed_in_dev_and_blocked_in_production(
    spark, run, warehouse, tmp_path
):
    valid_seed = tmp_path / "sound.csv"
    invalid_seed = tmp_path / "flawed.csv"
    dev_dir = tmp_path / "dev"
    valid_seed.write_text("id,item_id,event_date\n1,5,2020-01-01\n")
    invalid_seed.write_text("1,5,2020-01-01\n2,-5,2020-01-02\n2,-5,2020-01-02\n")
    assert run(f"run-models --seed {valid_seed} --run-date 2020-01-04") == SUCCESS
    assert run("audit incremental_model --grain") == SUCCESS

    main(
        f"backfill --seed {invalid_seed} --first 2020-01-01 --last 2020-01-03 --warehouse {dev_dir}".split()
    )
    run(f"diff incremental_model --dev {dev_dir} --output {tmp_path}/diff")
    assert values(spark.read.parquet(f"{tmp_path}/diff"), "id", "change") == [
        (2, "added")
    ]

    assert run(f"restate --seed {invalid_seed} --run-date 2020-01-04") == AUDIT_FAILED
    assert run("rebuild-full") == AUDIT_FAILED
    assert run("audit seed_model --forbid 'negative=item_id < 0'") == AUDIT_FAILED
    assert run("audit full_model") == SUCCESS
    assert values(warehouse.read("full_model")) == [(5, 1, date(2020, 1, 1))]


def test_build_staff_exit_code_reflects_publish_status(run, warehouse, tmp_path):
    for salary, exit_code in ((10, SUCCESS), (-10, AUDIT_FAILED)):
        pq.write_table(
            arrow_table(tables.STAFF_MODEL.schema, [(1, "Ada", salary)]),
            tmp_path / f"at{salary}.parquet",
        )
        assert run(f"build-staff --input {tmp_path}/at{salary}.parquet") == exit_code
    assert values(warehouse.read("staff_model")) == [(1, "Ada", 10)]
