"""CLI commands for table creation and maintenance."""

from argparse import Namespace

from wicketflow.cli.options import (
    AddParser,
    UsageError,
    add_command,
    add_database_options,
    session,
    open_store_from_options,
)
from wicketflow.schemas import DISCIPLINES
from wicketflow.storage import DatabaseStore, open_folder


def add_commands(add_parser: AddParser) -> None:
    create_parser = add_command(add_parser, "create-tables", create_tables)
    create_parser.add_argument("--target", required=True, metavar="JDBC_URL")
    add_database_options(create_parser)

    compact_parser = add_command(add_parser, "compact", compact)
    compact_parser.add_argument("tables", nargs="+", metavar="TABLE")
    compact_parser.add_argument("--target", required=True, metavar="FOLDER")


def create_tables(options: Namespace) -> None:
    """Create the two window tables in a database, with their primary keys."""
    store = open_store_from_options(options.target, options)
    if not isinstance(store, DatabaseStore):
        raise UsageError("only a database needs its tables created")
    for discipline in DISCIPLINES:
        store.create_window_table(discipline)


def compact(options: Namespace) -> None:
    """Compact table changes into snapshots and print the superseded folders that can be expired."""
    store = open_folder(session(), options.target)
    for table in map(store.table, options.tables):
        table.compact()
        for folder in table.superseded_folders():
            print(folder)
