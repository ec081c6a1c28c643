"""Scouting jobs: the player roster, reports on selected or top players, and chart data.

Each run writes its CSV reports to a new, dated subfolder of ``reports`` in the target.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from wicketflow.operators import reports
from wicketflow.operators.careers import careers_from_windows
from wicketflow.operators.roster import numbered_roster, selected_players
from wicketflow.operators.windows import window_totals, with_stored_rate
from wicketflow.plans.careers import rebuild_careers, window_careers
from wicketflow.runtime import run_concurrently, materialize, new_folder
from wicketflow.schemas import BATTING, BOWLING, DISCIPLINES, Discipline
from wicketflow.storage import Location, open_folder, read_table
from wicketflow.storage.reports import write_report

log = logging.getLogger(__name__)

_ENTRY_COLUMNS = ("place", "player_name", "total", "rate", "best", "appearances")


def new_report_folder(spark: SparkSession, target: Location | None) -> str:
    """Return a new output folder for this run's reports."""
    return new_folder(open_folder(spark, target).path("reports"))


def read_stored_careers(spark: SparkSession, source: Location) -> list[DataFrame]:
    """Read the batting and bowling career tables written by the batch analysis and card imports."""
    return [read_table(spark, source, discipline.careers) for discipline in DISCIPLINES]


def _write_and_log_report(rows: DataFrame, folder: str, discipline: Discipline) -> None:
    path = f"{folder}/{discipline.label}_statistics"
    if write_report(rows, path):
        log.info("Wrote the %s report to %s.", discipline.label, path)
    else:
        log.info("There is nobody to write a %s report on.", discipline.label)


def _with_snake_case_headings(entries: DataFrame, discipline: Discipline) -> DataFrame:
    report = entries.select("place", *reports.report_csv_columns(discipline))
    return report.toDF(*[column.lower().replace(" ", "_") for column in report.columns])


def write_default_report(
    careers: DataFrame, discipline: Discipline, folder: str
) -> DataFrame:
    """Write the top ten careers to a single CSV file in rank order and return them."""
    top_ten = materialize(
        reports.top_entries(reports.report_entries(careers, discipline))
    )
    ordered = top_ten.coalesce(1).sortWithinPartitions("place")
    _write_and_log_report(
        ordered.select(reports.report_csv_columns(discipline)), folder, discipline
    )
    return _with_snake_case_headings(ordered, discipline)


def batting_report_top10(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Write the top ten careers by runs to a single CSV file and return them.

    Null run totals sort first, and ties are broken by name.
    """
    careers = window_careers(spark, source, BATTING)
    return write_default_report(careers, BATTING, new_report_folder(spark, target))


def bowling_report_top10(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Write the top ten careers by wickets to a single CSV file and return them.

    Wicket efficiency is wickets per spell. Null wicket totals sort first, and ties are broken by
    name.
    """
    careers = window_careers(spark, source, BOWLING)
    return write_default_report(careers, BOWLING, new_report_folder(spark, target))


def archive_top_run_scorers(spark: SparkSession, source: Location) -> DataFrame:
    """Return the top ten run scorers directly from the event archive, without writing any output.

    Applies the same transformations as the persisted pipeline: windows, careers, report.
    """
    events = read_table(spark, source, BATTING.events).where(isnotnull(BATTING.name))
    windows = with_stored_rate(window_totals(events, BATTING), BATTING)
    scorers = careers_from_windows(windows, BATTING).where(
        isnotnull(BATTING.career_total)
    )
    top_ten = reports.top_entries(reports.report_entries(scorers, BATTING))
    return _with_snake_case_headings(top_ten, BATTING)


def player_roster(spark: SparkSession, source: Location) -> DataFrame:
    """List every player with their role (batsman, bowler or all-rounder) and selection number.

    Players are numbered from 1, sorted by role in that order and then by name.
    """
    return numbered_roster(
        *(read_table(spark, source, discipline.stats) for discipline in DISCIPLINES)
    )


def resolve_selections(spark: SparkSession, source: Location) -> DataFrame:
    """Resolve each request's selection numbers to players, or report why none were selected.

    Unknown and duplicate numbers are ignored, but any non-integer token makes the whole selection
    ``invalid``. The other failure statuses are ``empty`` and ``unknown``.
    """
    roster = materialize(player_roster(spark, source))
    return selected_players(read_table(spark, source, "report_requests"), roster)


def write_requested_reports(
    requests: DataFrame,
    batting: DataFrame,
    bowling: DataFrame,
    folder: str,
    charts: bool = False,
) -> DataFrame:
    """Write the reports for ``requests`` from the two career tables and return their entries.

    There are too many requests to write one file each, so the CSV files start with a ``Request``
    column. Each request's entries are contiguous and sorted. If ``charts`` is set, the chart data
    is written too.
    """
    roster = materialize(numbered_roster(batting, bowling))
    entries = materialize(reports.requested_reports(requests, roster, batting, bowling))

    def write_discipline_report(discipline: Discipline) -> None:
        rows = (
            entries.where(col("report") == discipline.label)
            .repartition("request_id")
            .sortWithinPartitions("request_id", "place")
            .select(
                col("request_id").alias("Request"),
                *reports.report_csv_columns(discipline),
            )
        )
        _write_and_log_report(rows, folder, discipline)

    run_concurrently(requests.sparkSession, write_discipline_report, DISCIPLINES)
    if charts:
        write_report(materialize(reports.report_charts(entries)), f"{folder}/charts")
    return entries.select("request_id", "report", *_ENTRY_COLUMNS)


def scout_report_run(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Process all report requests: rebuild the careers, number the roster and write the CSV files.

    Each request gets a batting and a bowling report on its selected players. A request that is
    blank, malformed or matches no players falls back to the top ten and never fails the job.
    Careers are built from the windows only and stored in the report folder, so the target's own
    career tables are not modified.
    """
    requests = read_table(spark, source, "report_requests")
    folder = new_report_folder(spark, target)
    batting, bowling = run_concurrently(
        spark,
        lambda discipline: rebuild_careers(spark, source, folder, discipline),
        DISCIPLINES,
    )
    return write_requested_reports(requests, batting, bowling, folder)


def requested_report_charts(spark: SparkSession, source: Location) -> DataFrame:
    """Return chart data for each requested report: bar order, colours and bubble sizes."""
    requests = read_table(spark, source, "report_requests")
    batting, bowling = run_concurrently(
        spark,
        lambda discipline: materialize(window_careers(spark, source, discipline)),
        DISCIPLINES,
    )
    roster = materialize(numbered_roster(batting, bowling))
    return reports.report_charts(
        reports.requested_reports(requests, roster, batting, bowling)
    )


def batting_chart_table(spark: SparkSession, source: Location) -> DataFrame:
    """Return chart data for all named batters.

    Bars are sorted by ascending strike rate, colour values are that rate normalized to [0, 1], and
    bubble size scales with the highest score.
    """
    return reports.batting_chart(window_careers(spark, source, BATTING))


def bowling_chart_table(spark: SparkSession, source: Location) -> DataFrame:
    """Return chart data for all named bowlers.

    Bars are sorted by ascending economy, and bubble size scales with the best figures. Every row
    includes the mean wicket efficiency reference line and the economy value that positions its
    label.
    """
    return reports.bowling_chart(window_careers(spark, source, BOWLING))
