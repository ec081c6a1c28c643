"""CLI commands for jobs that run to completion."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import timedelta
from inspect import signature

from wicketflow.catalogue import JOBS, JOBS_BY_AREA, LIVE_QUERIES, get_job_description
from wicketflow.cli.options import (
    LOCATION,
    AddParser,
    add_command,
    add_database_options,
    add_output_options,
    output_result,
    minutes,
    session,
    open_store_from_options,
)
from wicketflow.operators.roster import numbered_roster
from wicketflow.plans.card_import import import_card_files
from wicketflow.plans.scouting import write_requested_reports, read_stored_careers
from wicketflow.runtime import new_folder


def add_commands(add_parser: AddParser) -> None:
    add_command(add_parser, "jobs", list_jobs)

    subparsers = add_command(add_parser, "run", run).add_subparsers(
        metavar="JOB", required=True
    )
    for name, job in JOBS.items():
        _add_job_options(subparsers.add_parser(name, description=job.__doc__), job)

    import_parser = add_command(add_parser, "import-cards", import_cards)
    for discipline in ("batting", "bowling"):
        import_parser.add_argument(
            f"--{discipline}",
            required=True,
            metavar="PATH",
            help="file, folder or glob",
        )
    import_parser.add_argument(
        "--target", required=True, metavar=LOCATION, help="has the career tables"
    )
    import_parser.add_argument(
        "--true-overs", action="store_true", help="read 3.4 overs as 22 balls"
    )

    roster_parser = add_command(add_parser, "roster", roster)
    report_parser = add_command(add_parser, "report", report)
    report_parser.add_argument(
        "--folder", required=True, help="gets a dated subfolder of CSV reports"
    )
    report_parser.add_argument(
        "--select",
        action="append",
        metavar="NUMBERS",
        help='roster numbers such as "1,3,5"; may be repeated, for a pair of reports each',
    )
    for parser in (roster_parser, report_parser):
        parser.add_argument(
            "--source", required=True, metavar=LOCATION, help="has the careers"
        )
    for parser in (import_parser, roster_parser, report_parser):
        add_database_options(parser)
        add_output_options(parser)


def _get_job_parameters(job: Callable) -> dict[str, object]:
    """Map a job's parameters to their defaults, excluding ``spark``, ``source`` and ``target``."""
    parameters = signature(job).parameters
    return {
        name: parameter.default
        for name, parameter in parameters.items()
        if name not in ("spark", "source", "target")
    }


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job, target=None)
    parser.add_argument(
        "--source", required=True, metavar=LOCATION, help="has the input tables"
    )
    if "target" in signature(job).parameters:
        parser.add_argument(
            "--target", required=True, metavar=LOCATION, help="gets the output"
        )
    for name, default in _get_job_parameters(job).items():
        option = f"--{name.replace('_', '-')}"
        arg_type = minutes if isinstance(default, timedelta) else type(default)
        if arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            help_kwargs = {
                "metavar": arg_type.__name__.upper(),
                "help": "default: %(default)s",
            }
            parser.add_argument(option, type=arg_type, default=default, **help_kwargs)
    add_database_options(parser)
    add_output_options(parser)


def list_jobs(options: Namespace) -> None:
    """List the jobs for `run` and the queries for `live`."""
    sections = {
        area: {job.__name__: job for job in jobs} for area, jobs in JOBS_BY_AREA.items()
    }
    paragraphs = [
        "\n".join(
            [
                heading,
                *(
                    f"  {name:<32}{get_job_description(job)}"
                    for name, job in jobs.items()
                ),
            ]
        )
        for heading, jobs in {**sections, "Live queries": LIVE_QUERIES}.items()
    ]
    print("\n\n".join(paragraphs))


def run(options: Namespace) -> None:
    """Run one of the listed jobs."""
    job = options.job
    job_kwargs = {name: getattr(options, name) for name in _get_job_parameters(job)}
    if options.target:
        job_kwargs["target"] = open_store_from_options(options.target, options)
    output_result(
        job(session(), open_store_from_options(options.source, options), **job_kwargs),
        job.__name__,
        options,
    )


def import_cards(options: Namespace) -> None:
    """Import season-card CSV files into the career tables, and verify the load."""
    target = open_store_from_options(options.target, options)
    paths = options.batting, options.bowling
    summary_df = import_card_files(session(), *paths, target, options.true_overs)
    output_result(summary_df, "import_cards", options)


def roster(options: Namespace) -> None:
    """List the players in the career tables with their roster numbers for `report --select`."""
    career_dfs = read_stored_careers(
        session(), open_store_from_options(options.source, options)
    )
    output_result(numbered_roster(*career_dfs).orderBy("ordinal"), "roster", options)


def report(options: Namespace) -> None:
    """Write reports and chart data for the selected players, or the top ten by default."""
    spark = session()
    selections = list(enumerate(options.select or [None], start=1))
    requests_df = spark.createDataFrame(
        selections, "request_id bigint, selection string"
    )
    career_dfs = read_stored_careers(
        spark, open_store_from_options(options.source, options)
    )
    entries_df = write_requested_reports(
        requests_df, *career_dfs, new_folder(options.folder), charts=True
    )
    output_result(
        entries_df.orderBy("request_id", "report", "place"), "report", options
    )
