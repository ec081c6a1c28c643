"""Run a corpus job on a folder of tables, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc

from wicketflow.cli.options import session
from wicketflow.llm.queries import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m wicketflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        help_text = getdoc(job).splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            job.__name__, help=help_text, description=getdoc(job)
        )
        job_parser.add_argument(
            "--source", required=True, metavar="FOLDER", help="has the input tables"
        )
        job_parser.add_argument(
            "--output", required=True, metavar="FOLDER", help="must not exist yet"
        )
        job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(session(), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
