"""Batch analysis jobs that aggregate stored windows into career tables."""

import logging
import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wicketflow.functions.rates import total
from wicketflow.operators.careers import careers_from_windows
from wicketflow.operators.joins import union_all
from wicketflow.operators.windows import regroup_batting_windows
from wicketflow.runtime import run_concurrently
from wicketflow.schemas import BATTING, BOWLING, DISCIPLINES, Discipline
from wicketflow.storage import Location, open_store, read_table, replace_table

log = logging.getLogger(__name__)

HALF_HOUR_TABLE = "windowed_batting_analysis"

_ALL_ROUNDERS_SQL = """
    SELECT player_name, career_runs, avg_strike_rate, innings_count,
           career_wickets, avg_economy, spells_bowled
    FROM batch_batting_analysis
    JOIN batch_bowling_analysis ON player_name <=> bowler_name
"""


def window_careers(
    spark: SparkSession,
    source: Location,
    discipline: Discipline,
    weigh_by_balls: bool = False,
) -> DataFrame:
    """Aggregate a discipline's stored windows into career stats."""
    stats = read_table(spark, source, discipline.stats)
    return careers_from_windows(stats, discipline, weigh_by_balls)


def rebuild_careers(
    spark: SparkSession,
    source: Location,
    target: Location | None,
    discipline: Discipline,
    weigh_by_balls: bool = False,
) -> DataFrame:
    """Overwrite a discipline's career table with :func:`window_careers` and return it."""
    careers = window_careers(spark, source, discipline, weigh_by_balls)
    return replace_table(target, discipline.careers, careers)


def career_batting(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    weigh_by_balls: bool = False,
) -> DataFrame:
    """Aggregate stored batting windows by player and write ``batch_batting_analysis``.

    Every stored row counts as an innings, so compact the windows first if they contain stale
    versions. Null names form their own group. The average strike rate is the unweighted mean of
    the window rates, or is computed from the career totals if ``weigh_by_balls`` is set.
    """
    return rebuild_careers(spark, source, target, BATTING, weigh_by_balls)


def career_bowling(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Aggregate stored bowling windows by bowler and write ``batch_bowling_analysis``.

    Every stored row counts as a spell, so compact the windows first if they contain stale
    versions. Null names form their own group. The average economy is the unweighted mean of the
    window rates.
    """
    return rebuild_careers(spark, source, target, BOWLING)


def batting_half_hour_windows(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Roll up each player's batting windows to 30 minutes and write ``windowed_batting_analysis``.

    Stored windows are assigned by start time. The strike rate is the unweighted mean of the stored
    rates.
    """
    stats = read_table(spark, source, BATTING.stats)
    return replace_table(target, HALF_HOUR_TABLE, regroup_batting_windows(stats))


def batch_analysis_run(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    weigh_by_balls: bool = False,
) -> DataFrame:
    """Overwrite all three analysis tables and return each table's row count and total.

    Logs the overall elapsed time of the three writes. With ``weigh_by_balls``, the career strike
    rate is computed from the career totals instead of as the mean of the window rates.
    """
    store = open_store(spark, target)
    batting_job = partial(career_batting, weigh_by_balls=weigh_by_balls)
    jobs = (batting_job, career_bowling, batting_half_hour_windows)
    start_time = time.monotonic()
    run_concurrently(spark, lambda job: job(spark, source, store), jobs)
    log.info("The batch analysis took %.2f seconds.", time.monotonic() - start_time)

    total_col_by_table = {
        BATTING.careers: BATTING.career_total,
        BOWLING.careers: BOWLING.career_total,
        HALF_HOUR_TABLE: "runs_in_window",
    }
    return union_all(
        store.read(table_name).agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            total(column).alias("total"),
        )
        for table_name, column in total_col_by_table.items()
    )


def register_career_views(spark: SparkSession, source: Location) -> None:
    """Register ``batch_batting_analysis`` and ``batch_bowling_analysis`` as temporary views."""
    for discipline in DISCIPLINES:
        window_careers(spark, source, discipline).createOrReplaceTempView(
            discipline.careers
        )


def all_rounder_sql_view(spark: SparkSession, source: Location) -> DataFrame:
    """Register the career views and query them for players who both bat and bowl.

    The views are session-scoped and named after the career tables.
    """
    register_career_views(spark, source)
    return spark.sql(_ALL_ROUNDERS_SQL)
