"""Command-line entry point for corpus queries: `python -m tillstream.llm QUERY TABLES OUTPUT`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillstream.llm.queries import QUERIES
from tillstream.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query on a directory of tables and write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m tillstream.llm",
        description="Prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "tables",
            help="the folder with documents.parquet, pages.parquet and labels.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        create_session(f"tillstream-{args.query.__name__}"), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
