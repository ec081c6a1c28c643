"""End-to-end pipelines that run several stages in order against one target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wicketflow.functions.rates import total
from wicketflow.operators.joins import union_all
from wicketflow.operators.roster import classify_roles
from wicketflow.plans.card_import import import_cards
from wicketflow.plans.careers import batting_half_hour_windows, rebuild_careers
from wicketflow.plans.scouting import write_default_report, new_report_folder
from wicketflow.plans.window_upkeep import backfill_windows, compact_windows
from wicketflow.runtime import run_concurrently
from wicketflow.schemas import BATTING, BOWLING, DISCIPLINES, Discipline
from wicketflow.storage import Location, Store, read_table
from wicketflow.streaming.job import LiveJob
from wicketflow.streaming.windows import (
    start_bowling_windows,
    start_feed_windows,
    start_guarded_batting_windows,
)

_WINDOW_STREAMS = {
    BATTING: start_guarded_batting_windows,
    BOWLING: start_bowling_windows,
}


def feed_to_scout_report(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Stream the feed into windows, roll them up, import the cards and write both top-ten reports.

    Returns each player's role and summary stats. The streams resume from their checkpoints and the
    downstream stages are idempotent, so the job is safe to rerun after any interruption.
    """
    job = LiveJob.catching_up(spark, source, target)
    store = job.target
    folder = new_report_folder(spark, store)

    def run_stages(discipline: Discipline) -> DataFrame:
        cards = read_table(spark, source, discipline.cards)
        _WINDOW_STREAMS[discipline](job).awaitTermination()
        if discipline is BATTING:
            batting_half_hour_windows(spark, store, store)
        rebuild_careers(spark, store, store, discipline)
        import_cards(cards, store, discipline)
        careers = store.read(discipline.careers)
        write_default_report(careers, discipline, folder)
        return careers

    batting, bowling = run_concurrently(spark, run_stages, _WINDOW_STREAMS)
    metric_cols = ("career_runs", "innings_count", "career_wickets", "spells_bowled")
    return classify_roles(batting, bowling, *metric_cols)


def shared_window_tables_run(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Merge stored, archived and live data into one pair of window tables and rebuild the careers.

    Stored windows are compacted first. On matching keys, archive windows overwrite stored ones and
    feed windows overwrite both. Windows that do not fit the column types are rejected. Returns the
    stored and rejected window counts, career total, best figure and mean rate for each discipline
    and player.
    """
    job = LiveJob.catching_up(spark, source, target)

    def run_stages(discipline: Discipline) -> DataFrame:
        compact_windows(spark, source, job.target, discipline)
        # Skip the backfill on restart so it cannot overwrite rows the stream has already written.
        if not job.stream(discipline.stats).start.is_restart:
            backfill_windows(spark, source, job.target, discipline)
        start_feed_windows(job, discipline).awaitTermination()
        rebuild_careers(spark, job.target, job.target, discipline)
        return _career_summary(job.target, discipline)

    return union_all(run_concurrently(spark, run_stages, DISCIPLINES))


def _career_summary(store: Store, discipline: Discipline) -> DataFrame:
    dfs = [store.read(discipline.careers).withColumn("held_back", lit(0))]
    if store.table(discipline.rejects).exists():
        dfs.append(
            store.read(discipline.rejects).select(
                discipline.name, lit(1).alias("held_back")
            )
        )
    keys = lit(discipline.label).alias("discipline"), col(discipline.name).alias(
        "player_name"
    )
    return (
        union_all(dfs)
        .groupBy(*keys)
        .agg(
            total(discipline.career_appearances).alias("window_count"),
            total("held_back").alias("held_back"),
            F.max(discipline.career_total).alias("total"),
            F.max(discipline.career_best).alias("best"),
            F.max(discipline.career_rate).alias("rate"),
        )
    )
