"""Commands that run streaming jobs against the source topics."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql.streaming import StreamingQuery

from tillstream import tables
from tillstream.cli import options
from tillstream.plans.daily_report import run_daily_report
from tillstream.sinks.database import Database, DatabaseTable, get_configured_database
from tillstream.sources.brokers import FolderBroker, KafkaBroker
from tillstream.streaming import (
    checks,
    ingest,
    live_orders,
    live_sales,
    live_visitors,
    to_database,
)
from tillstream.streaming.monitor import ProgressMonitor
from tillstream.streaming.runner import DEFAULT_TRIGGER_SECONDS, StreamRunner

JobStarter = Callable[[StreamRunner, Namespace], StreamingQuery]


def _with_database_sink(
    start: Callable[[StreamRunner, Database, DatabaseTable], StreamingQuery],
    table: DatabaseTable,
) -> JobStarter:
    def start_job(streams: StreamRunner, args: Namespace) -> StreamingQuery:
        database = get_configured_database(
            streams.warehouse.spark, streams.warehouse.root
        )
        return start(streams, database, table.renamed(dict(args.rename)))

    return start_job


def _start_price_check(streams: StreamRunner, args: Namespace) -> StreamingQuery:
    return checks.start_price_check(
        streams, lambda: streams.warehouse.spark.read.parquet(args.prices)
    )


JOBS: dict[str, JobStarter] = {
    "sales": lambda streams, args: ingest.start_sales(streams, args.recover),
    "orders": lambda streams, _: ingest.start_orders(streams),
    "log-metrics": lambda streams, _: ingest.start_log_metrics(streams),
    "sales-to-database": _with_database_sink(
        to_database.start_sales, to_database.SALES_DB_TABLE
    ),
    "orders-to-database": _with_database_sink(
        to_database.start_orders, to_database.ORDERS_DB_TABLE
    ),
    "log-metrics-to-database": _with_database_sink(
        to_database.start_log_metrics, to_database.METRICS_DB_TABLE
    ),
    "guarded-orders": lambda streams, _: ingest.start_guarded_orders(streams),
    "log-archive": lambda streams, _: ingest.start_log_archive(streams),
    "quarantine": lambda streams, _: checks.start_quarantine(streams),
    "price-check": _start_price_check,
    "unique-sales": lambda streams, _: live_sales.start_unique_sales(streams),
    "sliding-revenue": lambda streams, _: live_sales.start_sliding_revenue(streams),
    "leaderboard": lambda streams, _: live_sales.start_leaderboard(
        streams, streams.table(tables.SALES).read()
    ),
    "payment-matches": lambda streams, _: live_sales.start_payment_matches(streams),
    "order-states": lambda streams, _: live_orders.start_order_states(
        streams, streams.table(tables.ORDERS).read()
    ),
    "unpaid-alerts": lambda streams, _: live_orders.start_unpaid_alerts(streams),
    "sessions": lambda streams, _: live_visitors.start_sessions(streams),
    "burst-alerts": lambda streams, _: live_visitors.start_burst_alerts(streams),
}


def register(subparsers: options.Commands) -> None:
    parser = options.add_command(subparsers, "stream", stream)
    parser.add_argument(
        "jobs", nargs="+", choices=JOBS, metavar="JOB", help=", ".join(JOBS)
    )
    _add_source_options(parser, start="latest")
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--trigger-seconds",
        type=int,
        default=DEFAULT_TRIGGER_SECONDS,
        help="default: %(default)s",
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="work off what the topics hold, then stop"
    )
    parser.add_argument(
        "--recover",
        action="store_true",
        help="for sales: after lost progress, add what is missing",
    )
    parser.add_argument(
        "--prices",
        metavar="PARQUET",
        help="for price-check: the list of product_id and price",
    )
    options.add_key_value_option(
        parser,
        "--rename",
        "for the database jobs: what a table or a column is called there",
    )
    parser.add_argument(
        "--record-progress",
        action="store_true",
        help="keep each batch's figures in tables",
    )

    _add_source_options(
        options.add_command(subparsers, "daily-report", daily_report), start="earliest"
    )


def stream(args: Namespace) -> int:
    """Run streaming jobs concurrently.

    Each job resumes from its own checkpoint in the warehouse. If one fails, all are stopped.
    """
    if "price-check" in args.jobs and not args.prices:
        raise options.UsageError("price-check needs --prices")
    streams = replace(
        _streams(args, None if args.once else args.trigger_seconds),
        keep_write_log=args.record_progress,
    )
    queries = [JOBS[name](streams, args) for name in dict.fromkeys(args.jobs)]
    ProgressMonitor(
        queries, streams.table(tables.STREAM_PROGRESS) if args.record_progress else None
    ).wait()
    return options.SUCCESS


def daily_report(args: Namespace) -> int:
    """Ingest new messages from all three topics, then rebuild, audit and publish the daily shop report."""
    return options.audit_exit_code(
        run_daily_report(_streams(args, trigger_seconds=None)).published
    )


def _add_source_options(parser: ArgumentParser, start: str) -> None:
    options.add_warehouse_option(parser)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="HOST:PORT", help="the bootstrap servers"
    )
    source_group.add_argument(
        "--exports", metavar="FOLDER", help="topics kept as Parquet"
    )
    options.add_key_value_option(
        parser,
        "--source-option",
        "an option of Spark's source, such as maxOffsetsPerTrigger",
    )
    parser.add_argument(
        "--start",
        choices=("earliest", "latest"),
        default=start,
        help="without saved progress; default: %(default)s",
    )


def _streams(args: Namespace, trigger_seconds: int | None) -> StreamRunner:
    source_options = dict(args.source_option)
    broker = (
        KafkaBroker(args.kafka, source_options)
        if args.kafka
        else FolderBroker(args.exports, source_options)
    )
    return StreamRunner(options.warehouse(args), broker, args.start, trigger_seconds)
