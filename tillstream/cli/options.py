"""Shared command-line options and the helpers that handle them."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import create_session
from tillstream.warehouse import Warehouse

SUCCESS = 0
AUDIT_FAILED = 3


class UsageError(Exception):
    """Raised when arguments parse successfully but are invalid in combination."""


class Commands(Protocol):
    """Protocol for the object returned by `add_subparsers`."""

    def add_parser(self, name: str, **kwargs: Any) -> ArgumentParser: ...


def add_command(
    subparsers: Commands, name: str, handler: Callable[[Namespace], int]
) -> ArgumentParser:
    """Register a subcommand, using the docstring of `handler` as its help text."""
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(run=handler)
    add_key_value_option(
        parser, "--conf", "a Spark setting, on top of the library's defaults"
    )
    return parser


def add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def add_warehouse_option(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--warehouse",
        required=required,
        metavar="FOLDER",
        help="where the tables are kept",
    )


def add_date_range_options(parser: ArgumentParser, required: bool) -> None:
    for bound in ("first", "last"):
        parser.add_argument(
            f"--{bound}",
            type=date.fromisoformat,
            required=required,
            help=f"the {bound} day, included",
        )


def add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="otherwise, print this many rows",
    )


def session_from_args(args: Namespace) -> SparkSession:
    return create_session(f"tillstream-{args.command}", dict(args.conf))


def warehouse(args: Namespace) -> Warehouse:
    return Warehouse(session_from_args(args), args.warehouse)


def deliver(df: DataFrame, args: Namespace) -> int:
    """Write `df` as Parquet or print it (see `add_output_options`). Never overwrites an existing directory."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=80)
    return SUCCESS


def audit_exit_code(passed: bool) -> int:
    return SUCCESS if passed else AUDIT_FAILED


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value
