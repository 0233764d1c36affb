"""Commands for warehouse setup and maintenance."""

from __future__ import annotations

from argparse import Namespace

from tillstream import tables
from tillstream.cli import options
from tillstream.plans.redrive import redrive, read_unreleased_messages
from tillstream.session import materialize, get_shared_folder

_PROBE_ROWS = 100


def register(subparsers: options.Commands) -> None:
    options.add_command(subparsers, "check", check)

    parser = options.add_command(subparsers, "import", import_exports)
    parser.add_argument(
        "names",
        nargs="+",
        choices=tables.EXPORTED_TABLES,
        metavar="EXPORT",
        help=", ".join(tables.EXPORTED_TABLES),
    )
    options.add_warehouse_option(parser)
    parser.add_argument(
        "--exports",
        required=True,
        metavar="FOLDER",
        help="where the exported tables are",
    )

    parser = options.add_command(subparsers, "compact", compact)
    parser.add_argument("table", choices=tables.TABLES_BY_NAME, metavar="TABLE")
    options.add_warehouse_option(parser)

    options.add_warehouse_option(
        options.add_command(subparsers, "redrive", redrive_quarantine)
    )


def check(args: Namespace) -> int:
    """Verify that the cluster runs jobs and its executors can read and write the shared directory."""
    spark = options.session_from_args(args)
    probe_df = materialize(spark.range(_PROBE_ROWS))
    probe_df.show()
    if (row_count := probe_df.count()) != _PROBE_ROWS:
        raise RuntimeError(
            f"Only {row_count} of {_PROBE_ROWS} rows came back: {get_shared_folder(spark)} isn't shared"
        )
    print(f"{row_count} rows went through {get_shared_folder(spark)}")
    return options.SUCCESS


def import_exports(args: Namespace) -> int:
    """Bootstrap warehouse tables from a legacy system's exports. Existing tables are never overwritten."""
    warehouse = options.warehouse(args)
    if existing_names := [
        name
        for name in args.names
        if warehouse.table(tables.EXPORTED_TABLES[name]).exists()
    ]:
        raise options.UsageError(
            f"the warehouse already has tables for {', '.join(existing_names)}"
        )
    for name in args.names:
        warehouse.adopt(args.exports, name)
    return options.SUCCESS


def compact(args: Namespace) -> int:
    """Compact a table's batches and print its unreferenced paths. Safe to run while its stream is active.

    Paths written within the last day are excluded, as they may belong to an in-progress write.
    """
    table = options.warehouse(args).table(tables.TABLES_BY_NAME[args.table])
    table.compact()
    for path in table.unused_paths():
        print(path)
    return options.SUCCESS


def redrive_quarantine(args: Namespace) -> int:
    """Redrive quarantined messages as valid events if their only errors are renamed fields or quoted integers."""
    warehouse = options.warehouse(args)
    print(
        f"{redrive(warehouse)} messages released, {read_unreleased_messages(warehouse).count()} still quarantined"
    )
    return options.SUCCESS
