"""Command-line interface for running jobs manually or from a scheduler.

The exit code is 0 on success, 2 for invalid arguments and 3 if an audit failed. Job errors propagate as exceptions.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from tillstream import __version__
from tillstream.cli import analysis, models, streams, upkeep
from tillstream.cli.options import UsageError


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets `run`, which takes the parsed arguments and returns the exit code."""
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Jobs for the events of a web shop."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(
        title="commands", dest="command", metavar="COMMAND", required=True
    )
    for command_group in (streams, models, analysis, upkeep):
        command_group.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        return args.run(args)
    except UsageError as error:
        parser.error(str(error))
