"""Sessionize deliveries into bowling spells separated by an inactivity gap.

Spark's session windows emit a session only after the watermark closes it, but open spells must be
visible immediately and late-arriving balls must still count. Instead, each micro-batch merges its
balls into the stored spells within the session gap, which may extend a spell or merge two into one.

A spell's key includes the timestamp of its first ball. If a late ball moves that timestamp earlier,
the superseded row remains with its stats set to zero, so that sums over the table stay correct.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, window
from pyspark.sql.streaming import StreamingQuery

from wicketflow.functions.rates import economy_rate, total
from wicketflow.operators.cleaning import all_not_null
from wicketflow.operators.joins import lookup_by_key, union_all
from wicketflow.runtime import materialize
from wicketflow.storage import FolderTable, Location
from wicketflow.streaming.job import LiveJob

MAX_SPELL_GAP = timedelta(minutes=10)

_BOWLER_KEY = ["match_id", "bowler_name"]
_SPELL_KEY = [*_BOWLER_KEY, "first_ball"]
_STAT_COLUMNS = ["deliveries", "wickets", "runs_conceded"]
_IS_CURRENT = "deliveries > 0"


def start_bowling_spells(
    job: LiveJob, longest_pause: timedelta = MAX_SPELL_GAP
) -> StreamingQuery:
    """Start a streaming query that upserts open and closed spells into ``bowling_spells``."""
    stream = job.stream("bowling_spells")
    spells_table = job.folder.table(stream.table)
    balls_df = (
        stream.events("bowling")
        .where(all_not_null(*_BOWLER_KEY, "event_time"))
        .select(
            *_BOWLER_KEY,
            col("event_time").alias("first_ball"),
            col("event_time").alias("last_ball"),
            lit(1).alias("deliveries"),
            "wickets",
            "runs_conceded",
        )
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        # Balls in the same gap-sized tumbling window always belong to one spell. Pre-aggregating
        # leaves one row per bowler and window, however skewed the bowler key is.
        gap_window = window("first_ball", f"{longest_pause.total_seconds()} seconds")
        intervals_df = _aggregate_intervals(
            batch_df.groupBy(*_BOWLER_KEY, gap_window)
        ).drop("window")
        if spells_table.exists():
            mergeable_df = materialize(
                _find_mergeable_spells(
                    spells_table, intervals_df, batch_df, longest_pause
                )
            )
            merged_df = _merge_intervals(
                union_all([intervals_df, mergeable_df]), longest_pause
            )
            superseded_df = mergeable_df.drop(*_STAT_COLUMNS, "economy_rate").join(
                merged_df, _SPELL_KEY, "left_anti"
            )
            updates_df = union_all([merged_df, superseded_df]).fillna(0, _STAT_COLUMNS)
        else:
            updates_df = _merge_intervals(intervals_df, longest_pause)
        output_df = updates_df.withColumn(
            "economy_rate", economy_rate("runs_conceded", "deliveries")
        )
        spells_table.upsert(output_df.sortWithinPartitions(_SPELL_KEY), label)

    return stream.for_each_batch(balls_df, upsert_batch)


def _find_mergeable_spells(
    spells_table: FolderTable,
    intervals_df: DataFrame,
    batch_df: DataFrame,
    longest_pause: timedelta,
) -> DataFrame:
    """Return stored spells that overlap a new interval or are within ``longest_pause`` of one."""
    max_gap = lit(longest_pause)
    bounds_df = intervals_df.select(
        struct(*_BOWLER_KEY).alias("bowler"),
        (col("first_ball") - max_gap).alias("reach_from"),
        (col("last_ball") + max_gap).alias("reach_to"),
    )
    join_conditions = [
        *(col(column) == col("bowler")[column] for column in _BOWLER_KEY),
        col("last_ball") >= col("reach_from"),
        col("first_ball") <= col("reach_to"),
    ]
    stored_df = lookup_by_key(
        spells_table.read, batch_df.select(_BOWLER_KEY).distinct(), _BOWLER_KEY
    )
    return stored_df.where(_IS_CURRENT).join(bounds_df, join_conditions, "left_semi")


def _aggregate_intervals(grouped_intervals: GroupedData) -> DataFrame:
    return grouped_intervals.agg(
        F.min("first_ball").alias("first_ball"),
        F.max("last_ball").alias("last_ball"),
        *[total(column).alias(column) for column in _STAT_COLUMNS],
    )


def _merge_intervals(intervals_df: DataFrame, longest_pause: timedelta) -> DataFrame:
    """Merge each bowler's intervals that overlap or are at most ``longest_pause`` apart."""
    bowler_window = Window.partitionBy(_BOWLER_KEY).orderBy("first_ball", "last_ball")
    max_prev_end = F.max("last_ball").over(
        bowler_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("first_ball") > max_prev_end + lit(longest_pause)
    flagged_df = intervals_df.withColumn("after_pause", exceeds_gap)
    sessionized_df = flagged_df.withColumn(
        "spell", count_if("after_pause").over(bowler_window)
    )
    return _aggregate_intervals(sessionized_df.groupBy(*_BOWLER_KEY, "spell")).drop(
        "spell"
    )


def stream_bowling_spells(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Sessionize each bowler's balls into spells, splitting on gaps of more than ten minutes.

    Unlike the career tables, which treat every window as a spell, this computes actual spells,
    including open ones. The result is independent of arrival order. Returns the current rows of
    ``bowling_spells``.
    """
    job = LiveJob.catching_up(spark, source, target)
    return job.finish(start_bowling_spells(job), "bowling_spells").where(_IS_CURRENT)
