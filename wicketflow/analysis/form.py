"""Per-ball and per-match player form metrics, computed from the event archives.

Events are used as received, including duplicates and negative corrections.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    median,
    stddev_samp,
    try_divide,
    when,
)

from wicketflow.functions.rates import (
    card_strike_rate,
    economy_rate,
    strike_rate,
    total,
)
from wicketflow.operators.cleaning import all_not_null, repaired_balls, repaired_runs
from wicketflow.operators.matches import EVENT_ORDER, with_next_snapshot
from wicketflow.operators.ordered import (
    running_count,
    with_bounded_window_columns,
    with_running_aggregates,
    running_sum,
)
from wicketflow.operators.windows import QUARTER_HOURS
from wicketflow.runtime import materialize
from wicketflow.schemas import BATTING, BOWLING, Discipline
from wicketflow.storage import Location, read_table

RECENT_MATCHES = 5

_LAST_OPENING_OVER = 6
_LAST_MIDDLE_OVER = 15


def _read_valid_events(
    spark: SparkSession, source: Location, discipline: Discipline
) -> DataFrame:
    """Read events with a non-null match ID, player name and event time."""
    events_df = read_table(spark, source, discipline.events)
    return events_df.where(all_not_null("match_id", discipline.name, "event_time"))


def running_strike_rate(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each batter's cumulative runs, balls and strike rate within each match.

    Events are ordered by event time, then event ID. The rate is null while no balls have been
    counted.
    """
    partition_cols = ["match_id", "player_name"]
    aggregates = {
        "runs_so_far": running_sum("runs"),
        "balls_so_far": running_sum("balls"),
    }
    running_df = with_running_aggregates(
        _read_valid_events(spark, source, BATTING),
        partition_cols,
        EVENT_ORDER,
        **aggregates,
    )
    rate = strike_rate("runs_so_far", "balls_so_far")
    return running_df.select(
        "event_id", *partition_cols, *aggregates, rate.alias("strike_rate")
    )


def running_economy(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each bowler's cumulative deliveries, wickets, runs and economy within each match.

    Each event is one delivery, so this is the true economy rate, unlike that in the window tables.
    """
    partition_cols = ["match_id", "bowler_name"]
    aggregates = {
        "deliveries_so_far": running_count(),
        "wickets_so_far": running_sum("wickets"),
        "conceded_so_far": running_sum("runs_conceded"),
    }
    running_df = with_running_aggregates(
        _read_valid_events(spark, source, BOWLING),
        partition_cols,
        EVENT_ORDER,
        **aggregates,
    )
    rate = economy_rate("conceded_so_far", "deliveries_so_far")
    return running_df.select(
        "event_id", *partition_cols, *aggregates, rate.alias("economy_rate")
    )


def _aggregate_by_player_match(
    events_df: DataFrame,
    name_col: str,
    aggregates: dict[str, Column],
    build_trend_cols: Callable[[WindowSpec, WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Aggregate per player and match, number each player's matches, and add trend columns.

    ``build_trend_cols`` receives two window specs: one over the player's matches in order, and a
    rolling one over the last ``RECENT_MATCHES`` matches.
    """
    per_match_df = events_df.groupBy(name_col, "match_id").agg(
        F.min("event_time").alias("first_ball"),
        *[agg_expr.alias(column) for column, agg_expr in aggregates.items()],
    )
    order_by = ["first_ball", "match_id"]
    preceding_rows = RECENT_MATCHES - 1
    numbered_df = with_running_aggregates(
        materialize(per_match_df), [name_col], order_by, match_no=running_count()
    )
    return with_bounded_window_columns(
        numbered_df.select(name_col, "match_id", "match_no", *aggregates),
        [name_col],
        "match_no",
        lambda window: build_trend_cols(window, window.rowsBetween(-preceding_rows, 0)),
        before=preceding_rows,
    )


def batting_match_trend(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each batter's runs per match, match-over-match change and five-match rolling mean.

    A player's matches are numbered by the time of their first ball in each.
    """

    def build_trend_cols(
        player_window: WindowSpec, rolling_window: WindowSpec
    ) -> dict[str, Column]:
        return {
            "strike_rate": strike_rate("runs", "balls"),
            "runs_change": col("runs") - lag("runs").over(player_window),
            "recent_mean_runs": avg("runs").over(rolling_window),
        }

    aggregates = {"runs": total("runs"), "balls": total("balls")}
    return _aggregate_by_player_match(
        _read_valid_events(spark, source, BATTING),
        BATTING.name,
        aggregates,
        build_trend_cols,
    )


def bowling_match_trend(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each bowler's wickets per match, match-over-match change and rolling metrics.

    A bowler's matches are numbered by the time of their first ball in each. The rolling metrics
    cover five matches, and ``recent_economy`` uses the total runs and deliveries across them.
    """

    def build_trend_cols(
        player_window: WindowSpec, rolling_window: WindowSpec
    ) -> dict[str, Column]:
        return {
            "wickets_change": col("wickets") - lag("wickets").over(player_window),
            "recent_mean_wickets": avg("wickets").over(rolling_window),
            "recent_economy": economy_rate(
                F.sum("runs_conceded").over(rolling_window),
                F.sum("deliveries").over(rolling_window),
            ),
        }

    aggregates = {
        "deliveries": count("*"),
        "wickets": total("wickets"),
        "runs_conceded": total("runs_conceded"),
    }
    return _aggregate_by_player_match(
        _read_valid_events(spark, source, BOWLING),
        BOWLING.name,
        aggregates,
        build_trend_cols,
    )


def batting_consistency(spark: SparkSession, source: Location) -> DataFrame:
    """Measure each batter's consistency from the distribution of their per-match scores.

    ``variation`` is the coefficient of variation (sample standard deviation / mean); lower is more
    consistent. The exact median is safe for hot keys because Spark stores a count per distinct
    score rather than every row.
    """
    events_df = read_table(spark, source, BATTING.events).where(
        all_not_null("player_name", "match_id")
    )
    scores_df = events_df.groupBy("player_name", "match_id").agg(
        total("runs").alias("score")
    )
    mean = avg("score")
    stddev = stddev_samp("score")
    return scores_df.groupBy("player_name").agg(
        count("*").alias("matches"),
        mean.alias("mean_runs"),
        median("score").alias("median_runs"),
        stddev.alias("stddev_runs"),
        try_divide(stddev, mean).alias("variation"),
    )


def _group_by_phase(
    spark: SparkSession, source: Location, discipline: Discipline
) -> GroupedData:
    """Group events with a non-null player name by player and innings ``phase``.

    Events have no over number, so the phase is derived from the match's next score snapshot.
    """
    events_df = read_table(spark, source, discipline.events).where(
        isnotnull(discipline.name)
    )
    enriched_df = with_next_snapshot(
        events_df, read_table(spark, source, "match_stats")
    )
    overs = col("overs_completed")
    phase = (
        when(overs.isNull(), "unknown")
        .when(overs <= _LAST_OPENING_OVER, "opening")
        .when(overs <= _LAST_MIDDLE_OVER, "middle")
        .otherwise("closing")
    )
    return enriched_df.groupBy(discipline.name, phase.alias("phase"))


def batting_by_phase(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each batter's runs, balls and strike rate by phase (overs 1-6, 7-15 and 16+).

    Events with no subsequent score snapshot are assigned to the ``unknown`` phase.
    """
    runs, balls = total("runs"), total("balls")
    return _group_by_phase(spark, source, BATTING).agg(
        count("*").alias("event_count"),
        runs.alias("runs"),
        balls.alias("balls"),
        strike_rate(runs, balls).alias("strike_rate"),
    )


def bowling_by_phase(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each bowler's wickets and true economy rate by phase (overs 1-6, 7-15 and 16+).

    Events with no subsequent score snapshot are assigned to the ``unknown`` phase.
    """
    deliveries = count("*")
    conceded = total("runs_conceded")
    return _group_by_phase(spark, source, BOWLING).agg(
        deliveries.alias("deliveries"),
        total("wickets").alias("wickets"),
        conceded.alias("runs_conceded"),
        economy_rate(conceded, deliveries).alias("economy_rate"),
    )


def strike_rate_definitions(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each batter's career strike rate under all four definitions in use.

    ``basic_rate`` uses the raw events, ``card_rate`` is 0 when there are no balls, ``guarded_rate``
    repairs the events first, and ``window_mean_rate`` averages the player's per-window rates,
    matching the career table.
    """
    events_df = read_table(spark, source, BATTING.events).where(
        isnotnull("player_name")
    )
    has_runs_and_balls = all_not_null("runs", "balls")
    # F.window drops null timestamps. Three rates need those events, so fall back to arrival time.
    window = F.window(coalesce("event_time", "received_at"), QUARTER_HOURS.length)
    windows_df = events_df.groupBy(
        "player_name", isnotnull("event_time").alias("timed"), window
    ).agg(
        F.sum("runs").alias("runs"),
        F.sum("balls").alias("balls"),
        F.sum(when(has_runs_and_balls, repaired_runs())).alias("repaired_runs"),
        F.sum(when(has_runs_and_balls, repaired_balls())).alias("repaired_balls"),
    )
    return windows_df.groupBy("player_name").agg(
        strike_rate(F.sum("runs"), F.sum("balls")).alias("basic_rate"),
        card_strike_rate(F.sum("runs"), F.sum("balls")).alias("card_rate"),
        strike_rate(F.sum("repaired_runs"), F.sum("repaired_balls")).alias(
            "guarded_rate"
        ),
        avg(when(col("timed"), strike_rate("runs", "balls"))).alias("window_mean_rate"),
    )
