"""Commands that build, audit and compare models."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql.functions import col

from tillstream import tables
from tillstream.cli import options
from tillstream.operators import audits
from tillstream.operators.diff import column_diff, row_diff
from tillstream.plans import metrics, models, orders, sales, user_models
from tillstream.plans.chain import MODEL_START, ModelChain
from tillstream.plans.promotion import PromotionCandidate
from tillstream.plans.publish import write_audit_publish
from tillstream.sources.exports import TableReaders, get_table_readers
from tillstream.sources.seeds import read_lines
from tillstream.warehouse import Warehouse


def register(subparsers: options.Commands) -> None:
    _add_chain_options(options.add_command(subparsers, "run-models", run_models))
    for name, handler in (("restate", restate), ("backfill", backfill)):
        parser = options.add_command(subparsers, name, handler)
        _add_chain_options(parser)
        options.add_date_range_options(parser, required=handler is backfill)

    parser = options.add_command(subparsers, "missing-days", missing_days)
    _add_chain_options(parser)
    options.add_output_options(parser)

    parser = options.add_command(subparsers, "rebuild-full", rebuild_full)
    options.add_warehouse_option(parser)
    parser.add_argument(
        "--skip-audit",
        action="store_true",
        help="replace the model whatever its audit would say",
    )

    parser = options.add_command(subparsers, "build-staff", build_staff)
    options.add_warehouse_option(parser)
    parser.add_argument(
        "--input", required=True, metavar="PARQUET", help="rows of id, name and salary"
    )

    parser = options.add_command(subparsers, "daily-sales", daily_sales)
    options.add_warehouse_option(parser)
    parser.add_argument(
        "--rebuild", action="store_true", help="start again from the whole sales table"
    )

    options.add_warehouse_option(
        options.add_command(subparsers, "status-periods", status_periods)
    )

    parser = options.add_command(subparsers, "backfill-metrics", backfill_metrics)
    options.add_warehouse_option(parser)
    options.add_date_range_options(parser, required=True)

    parser = options.add_command(subparsers, "audit", audit)
    _add_model_options(parser)
    parser.add_argument(
        "--grain",
        action="store_true",
        help="also check that the model's grain identifies a row",
    )
    options.add_key_value_option(
        parser,
        "--forbid",
        "a further audit: its name and a SQL condition that no row may meet",
    )

    parser = options.add_command(subparsers, "diff", diff)
    _add_model_options(parser)
    parser.add_argument(
        "--dev", required=True, metavar="FOLDER", help="the development warehouse"
    )
    parser.add_argument(
        "--columns",
        action="store_true",
        help="summarise per column instead of listing keys",
    )

    parser = options.add_command(subparsers, "run-own-models", run_own_models)
    _add_definition_options(parser)
    options.add_date_range_options(parser, required=True)

    parser = options.add_command(subparsers, "refresh-own-models", refresh_own_models)
    _add_definition_options(parser)
    parser.add_argument(
        "--model-start",
        type=date.fromisoformat,
        required=True,
        help="the models' first day",
    )
    parser.add_argument(
        "--lookback",
        type=int,
        default=0,
        metavar="DAYS",
        help="finished days to build again",
    )
    _add_run_date_option(parser)

    parser = options.add_command(subparsers, "change-forward", change_forward)
    _add_definition_options(parser)
    parser.add_argument(
        "--first",
        type=date.fromisoformat,
        required=True,
        help="the first day of the change",
    )
    _add_run_date_option(parser)

    parser = options.add_command(subparsers, "promote", promote)
    _add_definition_options(parser)
    options.add_date_range_options(parser, required=True)
    parser.add_argument(
        "--dev",
        required=True,
        metavar="FOLDER",
        help="lasting storage in which to build",
    )
    parser.add_argument(
        "--diff-only",
        action="store_true",
        help="build and compare, but leave production as it is",
    )

    options.add_warehouse_option(
        options.add_command(subparsers, "roll-back", roll_back)
    )


def run_models(args: Namespace) -> int:
    """Process missing days before the run date, then rebuild, audit and publish the full model.

    Builds the whole chain in an empty warehouse. It is a no-op when nothing is due, so it is safe to run often.
    """
    return options.audit_exit_code(
        _build_model_chain(args).run(args.run_date).published
    )


def restate(args: Namespace) -> int:
    """Recompute days (all by default) even if already processed, then audit and publish the full model."""
    return options.audit_exit_code(
        _build_model_chain(args).restate(args.run_date, args.first, args.last).published
    )


def backfill(args: Namespace) -> int:
    """Backfill the incremental model for a date range without rebuilding downstream models."""
    _build_model_chain(args).backfill(args.run_date, args.first, args.last)
    return options.SUCCESS


def missing_days(args: Namespace) -> int:
    """List unprocessed date ranges before the run date, with their pending seed rows."""
    return options.deliver(_build_model_chain(args).backlog(args.run_date), args)


def rebuild_full(args: Namespace) -> int:
    """Rebuild the full model from the stored incremental model, leaving upstream models unchanged."""
    chain = ModelChain(options.warehouse(args))
    if args.skip_audit:
        chain.rebuild_full_unaudited()
        return options.SUCCESS
    return options.audit_exit_code(chain.publish_full(force=True).published)


def build_staff(args: Namespace) -> int:
    """Rebuild the staff model, and publish it if its three audits pass."""
    warehouse = options.warehouse(args)
    result = write_audit_publish(
        warehouse, models.STAFF, warehouse.spark.read.parquet(args.input)
    )
    return options.audit_exit_code(result.published)


def daily_sales(args: Namespace) -> int:
    """Refresh the cleaned sales and the daily sales model, rewriting only the days with new sales."""
    warehouse = options.warehouse(args)
    if args.rebuild:
        sales.compact_sales(warehouse, warehouse.table(tables.SALES).read())
        sales.build_daily_sales(warehouse)
    else:
        sales.catch_up_daily_sales(warehouse)
    return options.SUCCESS


def status_periods(args: Namespace) -> int:
    """Rebuild the status history of each order item, with a validity interval per status."""
    warehouse = options.warehouse(args)
    orders.build_status_periods(warehouse, warehouse.table(tables.ORDERS).read())
    return options.SUCCESS


def backfill_metrics(args: Namespace) -> int:
    """Backfill per-minute counts for a date range from the log archive. Stop the log-metrics job first."""
    warehouse = options.warehouse(args)
    archived_logs = (
        warehouse.table(tables.LOG_ARCHIVE)
        .read()
        .where(col("event_date").between(args.first, args.last))
    )
    metrics.backfill_metrics(warehouse, archived_logs, args.first, args.last)
    return options.SUCCESS


def audit(args: Namespace) -> int:
    """Run a stored model's audits and list the failing rows."""
    model = models.MODELS_BY_NAME[args.model]
    selected_audits = [
        *model.audits,
        *(audits.forbid(name, condition) for name, condition in args.forbid),
    ]
    if args.grain:
        selected_audits.append(audits.unique_grain(*model.grain))
    if not selected_audits:
        raise options.UsageError(
            f"{model.name} has no audits of its own; use --grain or --forbid"
        )
    violations = models.audit_model(
        model.name, options.warehouse(args).read(model.name), selected_audits
    )
    options.deliver(violations, args)
    return options.audit_exit_code(violations.isEmpty())


def diff(args: Namespace) -> int:
    """Compare a model between the production and development warehouses."""
    model = models.MODELS_BY_NAME[args.model]
    prod = options.warehouse(args)
    dev = Warehouse(prod.spark, args.dev)
    diff_fn = column_diff if args.columns else row_diff
    return options.deliver(
        diff_fn(prod.read(model.name), dev.read(model.name), model.grain), args
    )


def run_own_models(args: Namespace) -> int:
    """Build user-defined seed and SQL models for a date range, and publish them if all audits pass."""
    warehouse, model_defs, sources = _load_user_models(args)
    return options.audit_exit_code(
        not user_models.run_models(
            warehouse, model_defs, args.first, args.last, sources
        )
    )


def refresh_own_models(args: Namespace) -> int:
    """Build user-defined models for unprocessed days before the run date. No-op if none are due."""
    warehouse, model_defs, sources = _load_user_models(args)
    if args.lookback < 0 or all(model.kind != "by_day" for model in model_defs):
        raise options.UsageError(
            "the file must define a by_day model, and --lookback can't be negative"
        )
    audit_failures = user_models.run_due_days(
        warehouse, model_defs, args.model_start, args.run_date, args.lookback, sources
    )
    return options.audit_exit_code(not audit_failures)


def change_forward(args: Namespace) -> int:
    """Apply a forward-only change to a by-day model. Earlier days are kept, with nulls in added columns."""
    warehouse, model_defs, sources = _load_user_models(args)
    if [model.kind for model in model_defs] != ["by_day"]:
        raise options.UsageError(
            "the file must define exactly one model, of the kind by_day"
        )
    return options.audit_exit_code(
        not user_models.apply_forward_only_change(
            warehouse, *model_defs, args.first, args.run_date, sources
        )
    )


def promote(args: Namespace) -> int:
    """Build changed models in development, show the diff, and promote them to production if their audits pass."""
    prod, model_defs, sources = _load_user_models(args)
    candidate = PromotionCandidate.build(
        prod, args.dev, model_defs, args.first, args.last, sources
    )
    for model in model_defs:
        print(
            f"{model.name}: {dict(sorted(candidate.diff(model).groupBy('change').count().collect())) or 'same'}"
        )
    return options.audit_exit_code(args.diff_only or not candidate.promote())


def roll_back(args: Namespace) -> int:
    """Roll back the latest promotion without rebuilding. Repeat to roll back earlier promotions."""
    if not (names := options.warehouse(args).roll_back()):
        raise options.UsageError("no promotion is left to undo")
    print(f"Rolled back: {', '.join(names)}")
    return options.SUCCESS


def _add_definition_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "definitions",
        type=Path,
        metavar="TOML",
        help="the models, each after those that it reads",
    )
    options.add_warehouse_option(parser)
    parser.add_argument(
        "--exports",
        metavar="FOLDER",
        help="exported tables, for whatever the warehouse lacks",
    )


def _load_user_models(
    args: Namespace,
) -> tuple[Warehouse, list[user_models.UserModel], TableReaders]:
    try:
        model_defs = user_models.parse_models(args.definitions.read_text())
    except (OSError, TypeError, ValueError) as error:
        raise options.UsageError(f"{args.definitions}: {error}") from error
    warehouse = options.warehouse(args)
    return (
        warehouse,
        model_defs,
        get_table_readers(warehouse.spark, args.exports) if args.exports else {},
    )


def _add_run_date_option(parser: ArgumentParser) -> None:
    today = datetime.now(timezone.utc).date()
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today,
        help="days before it have ended",
    )


def _add_chain_options(parser: ArgumentParser) -> None:
    options.add_warehouse_option(parser)
    _add_run_date_option(parser)
    parser.add_argument(
        "--model-start",
        type=date.fromisoformat,
        default=MODEL_START,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--seed",
        metavar="CSV",
        help="first replace the seed table with this file or folder",
    )


def _add_model_options(parser: ArgumentParser) -> None:
    parser.add_argument("model", choices=models.MODELS_BY_NAME)
    options.add_warehouse_option(parser)
    options.add_output_options(parser)


def _build_model_chain(args: Namespace) -> ModelChain:
    chain = ModelChain(options.warehouse(args), args.model_start)
    if args.seed:
        chain.load_seed(read_lines(chain.warehouse.spark, args.seed))
    elif not chain.seed.exists():
        raise options.UsageError("the warehouse has no seed yet; use --seed")
    return chain
