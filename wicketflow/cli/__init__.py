"""Command-line interface. Pass ``@file`` to read arguments from a file, one per line."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from wicketflow.cli import batch, live, tables
from wicketflow.cli.options import UsageError


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wicketflow",
        description="Ball-by-ball cricket statistics on Apache Spark.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (batch, live, tables):
        module.add_commands(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wicketflow").setLevel(logging.INFO)
    try:
        options.command(options)
    except UsageError as error:
        parser.error(str(error))
