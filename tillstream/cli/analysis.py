"""Read-only commands for querying the warehouse and exported tables."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from tillstream import catalog
from tillstream.cli import options
from tillstream.plans.adhoc import run_sql
from tillstream.sources.exports import TableReaders, get_table_readers
from tillstream.warehouse import Warehouse


def register(subparsers: options.Commands) -> None:
    parser = options.add_command(subparsers, "describe", describe)
    parser.add_argument("name", nargs="?", choices=catalog.QUERIES, metavar="QUERY")

    parser = options.add_command(subparsers, "query", query)
    parser.add_argument(
        "name",
        choices=catalog.QUERIES,
        metavar="QUERY",
        help="see the command describe",
    )
    _add_table_options(parser)
    options.add_key_value_option(
        parser, "--param", "a parameter of the query, such as as_of=2026-04-13"
    )

    parser = options.add_command(subparsers, "sql", sql)
    parser.add_argument(
        "statement", help="a query that names tables, with :name for each parameter"
    )
    _add_table_options(parser)
    options.add_key_value_option(parser, "--param", "the text to bind to :NAME")


def describe(args: Namespace) -> int:
    """List the named queries, or show one query's description and parameters."""
    if args.name is None:
        for name, query_fn in catalog.QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")
        return options.SUCCESS
    query_fn = catalog.QUERIES[args.name]
    print(inspect.getdoc(query_fn))
    for name, default in _get_date_defaults(query_fn).items():
        print(f"--param {name}={default}")
    return options.SUCCESS


def query(args: Namespace) -> int:
    """Run a named query.

    Reports and predictions read from a warehouse, exports or both. All other queries run a job against exports
    in their own temporary warehouse.
    """
    query_fn = catalog.QUERIES[args.name]
    if args.name not in catalog.REPORTS and (args.warehouse or not args.exports):
        raise options.UsageError(f"{args.name} runs on --exports alone")
    parameters = {
        name: _parse_parameter(query_fn, name, raw_value)
        for name, raw_value in args.param
    }
    spark = options.session_from_args(args)
    source = (
        _get_table_readers(spark, args)
        if args.name in catalog.REPORTS
        else args.exports
    )
    return options.deliver(query_fn(spark, source, **parameters), args)


def sql(args: Namespace) -> int:
    """Run a SQL query that references the stored tables by name."""
    spark = options.session_from_args(args)
    return options.deliver(
        run_sql(
            spark, _get_table_readers(spark, args), args.statement, dict(args.param)
        ),
        args,
    )


def _add_table_options(parser: ArgumentParser) -> None:
    options.add_warehouse_option(parser, required=False)
    parser.add_argument(
        "--exports",
        metavar="FOLDER",
        help="exported tables, for whatever the warehouse lacks",
    )
    options.add_output_options(parser)


def _get_table_readers(spark: SparkSession, args: Namespace) -> TableReaders:
    if not (args.warehouse or args.exports):
        raise options.UsageError("name --warehouse, --exports or both")
    export_readers = get_table_readers(spark, args.exports) if args.exports else {}
    warehouse_readers = (
        Warehouse(spark, args.warehouse).readers() if args.warehouse else {}
    )
    return {**export_readers, **warehouse_readers}


def _get_date_defaults(query_fn: Callable) -> dict[str, date]:
    """Return the defaults of a query's date and datetime parameters, keyed by name."""
    parameters = inspect.signature(query_fn).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if isinstance(parameter.default, date)
    }


def _parse_parameter(query_fn: Callable, name: str, raw_value: str) -> Any:
    """Parse `raw_value` as the type of the parameter's default. Naive datetimes are treated as UTC."""
    defaults = _get_date_defaults(query_fn)
    if name not in defaults:
        raise options.UsageError(f"{query_fn.__name__} has no parameter {name}")
    try:
        value = type(defaults[name]).fromisoformat(raw_value)
    except ValueError as error:
        raise options.UsageError(f"{name}: {error}") from error
    return (
        value.replace(tzinfo=value.tzinfo or timezone.utc)
        if isinstance(value, datetime)
        else value
    )
