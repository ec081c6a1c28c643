"""CLI commands for running and monitoring streaming queries and replaying events to the feed."""

from argparse import Namespace
from collections.abc import Callable
from inspect import signature

from wicketflow.catalogue import LIVE_QUERIES
from wicketflow.cli.options import (
    LOCATION,
    AddParser,
    UsageError,
    add_command,
    add_database_options,
    add_feed_options,
    add_output_options,
    create_feed,
    output_result,
    minutes,
    session,
    open_store_from_options,
)
from wicketflow.operators.windows import Windowing
from wicketflow.plans.feed import archived_messages
from wicketflow.sources.feed import EARLIEST, LATEST
from wicketflow.streaming.job import LiveJob
from wicketflow.streaming.progress import supervise, trigger_history


def add_commands(add_parser: AddParser) -> None:
    live_parser = add_command(add_parser, "live", live)
    add = live_parser.add_argument
    add("queries", nargs="+", choices=LIVE_QUERIES, metavar="QUERY", help="see `jobs`")
    add("--target", required=True, metavar=LOCATION, help="gets the tables")
    add(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="keeps the progress and the state",
    )
    add(
        "--start",
        choices=(EARLIEST, LATEST),
        default=LiveJob.start,
        help="default: %(default)s",
    )
    add("--trigger", default=LiveJob.trigger, help="time between batches (%(default)s)")
    add("--once", action="store_true", help="work off what is available, then stop")
    add("--window", default=Windowing.length, help="length of a window (%(default)s)")
    add("--slide", help="time between sliding windows")
    add(
        "--lateness",
        default=Windowing.lateness,
        help="how late events may be (%(default)s)",
    )
    add(
        "--overs",
        type=float,
        default=Windowing.overs,
        help="bowled in a window (%(default)s)",
    )
    add(
        "--archive",
        metavar=LOCATION,
        help="for scoreboard, career_totals and delivery_pairs",
    )
    add("--run-no", type=int, help="number to publish bowling_change_log under")
    add(
        "--longest-pause",
        type=minutes,
        metavar="MINUTES",
        help="within one of bowling_spells",
    )

    replay_parser = add_command(add_parser, "replay", replay)
    replay_parser.add_argument(
        "--source", required=True, metavar=LOCATION, help="has the archives"
    )
    for parser in (live_parser, replay_parser):
        add_feed_options(parser)

    progress_parser = add_command(add_parser, "progress", progress)
    progress_parser.add_argument(
        "--checkpoint", required=True, metavar="FOLDER", help="as given to `live`"
    )
    add_output_options(progress_parser)
    for parser in (live_parser, replay_parser, progress_parser):
        add_database_options(parser)


def _get_query_arguments(start: Callable, options: Namespace) -> dict[str, object]:
    """Build the keyword arguments that a query takes in addition to its ``LiveJob``."""
    kwargs = {}
    for parameter in list(signature(start).parameters.values())[1:]:
        value = getattr(options, parameter.name)
        if value is not None:
            kwargs[parameter.name] = value
        elif parameter.default is parameter.empty:
            raise UsageError(f"these queries need --{parameter.name.replace('_', '-')}")
    if "archive" in kwargs:
        kwargs["archive"] = open_store_from_options(options.archive, options)
    return kwargs


def live(options: Namespace) -> None:
    """Run streaming queries until they are stopped or one of them fails."""
    if {"batting_windows", "guarded_batting_windows"} <= set(options.queries):
        raise UsageError(
            "batting_windows and guarded_batting_windows keep the same table"
        )
    query_kwargs = {
        name: _get_query_arguments(LIVE_QUERIES[name], options)
        for name in options.queries
    }
    job = LiveJob(
        source=create_feed(options),
        target=open_store_from_options(options.target, options),
        checkpoint=options.checkpoint,
        start=options.start,
        trigger=None if options.once else options.trigger,
        windowing=Windowing(
            options.window, lateness=options.lateness, overs=options.overs
        ),
    )
    queries = (
        (name, LIVE_QUERIES[name](job, **kwargs))
        for name, kwargs in query_kwargs.items()
    )
    supervise(job, queries)


def progress(options: Namespace) -> None:
    """Show metrics for the latest streaming triggers: rates, duration, state and late rows."""
    triggers_df = trigger_history(session(), options.checkpoint)
    output_result(
        triggers_df.orderBy("started_at", ascending=False), "progress", options
    )


def replay(options: Namespace) -> None:
    """Publish archived events to the feed, routing each to the topic for its message type."""
    create_feed(options).publish(
        archived_messages(session(), open_store_from_options(options.source, options))
    )
