"""Options and helpers shared by the CLI commands."""

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wicketflow.catalogue import get_job_description
from wicketflow.runtime import session_builder
from wicketflow.schemas import ARCHIVES
from wicketflow.sources.feed import Feed, FileFeed, KafkaFeed
from wicketflow.storage import Store, open_store

AddParser = Callable[..., ArgumentParser]

LOCATION = "FOLDER|JDBC_URL"

# Read credentials from environment variables to keep them out of files and process listings.
_CREDENTIAL_VARIABLES = {
    "user": "WICKETFLOW_DB_USER",
    "password": "WICKETFLOW_DB_PASSWORD",
}


class UsageError(Exception):
    """Raised when individually valid options form an invalid combination."""


def add_command(
    add_parser: AddParser, name: str, command: Callable[[Namespace], None]
) -> ArgumentParser:
    parser = add_parser(
        name, help=get_job_description(command), description=command.__doc__
    )
    parser.set_defaults(command=command)
    return parser


def session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value


def _add_key_value_option(
    parser: ArgumentParser, option: str, metavar: str, description: str
) -> None:
    help_text = f"{description}; may be repeated"
    parser.add_argument(
        option,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=help_text,
    )


def add_database_options(parser: ArgumentParser) -> None:
    _add_key_value_option(
        parser, "--jdbc-option", "NAME=VALUE", "an option of Spark's JDBC source"
    )


def open_store_from_options(location: str | None, options: Namespace) -> Store:
    credentials = {
        option: os.environ[env_var]
        for option, env_var in _CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    return open_store(session(), location, {**credentials, **dict(options.jdbc_option)})


def add_feed_options(parser: ArgumentParser) -> None:
    feed_group = parser.add_mutually_exclusive_group(required=True)
    feed_group.add_argument(
        "--feed", metavar="FOLDER", help="a folder with feed_messages.parquet"
    )
    feed_group.add_argument(
        "--kafka", metavar="HOST:PORT", help="the bootstrap servers of the feed"
    )
    _add_key_value_option(
        parser, "--topic", "KIND=NAME", "the topic of a kind of message"
    )
    _add_key_value_option(
        parser, "--kafka-option", "NAME=VALUE", "an option of Spark's Kafka connector"
    )


def create_feed(options: Namespace) -> Feed:
    topics = dict(options.topic)
    if not topics.keys() <= ARCHIVES.keys():
        raise UsageError(f"the kinds of message are {', '.join(ARCHIVES)}")
    if options.kafka:
        return KafkaFeed(options.kafka, topics, dict(options.kafka_option))
    return FileFeed(options.feed, topics)


def add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save-in", metavar=LOCATION, help="gets the table <name>_result"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print (20)"
    )


def output_result(result_df: DataFrame, name: str, options: Namespace) -> None:
    """Save a result as ``<name>_result`` if ``--save-in`` is set, and print its first rows."""
    if options.save_in:
        table = open_store_from_options(options.save_in, options).table(
            f"{name}_result"
        )
        table.replace(result_df)
        result_df = table.read()
    if options.show:
        result_df.show(options.show, truncate=False)
