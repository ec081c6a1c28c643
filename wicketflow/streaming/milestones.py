"""Alerts for commentators when a batter reaches a run milestone.

Tracking each innings in a user-defined state function would shuffle all balls of a hot key to one
task. Instead, a streaming aggregation maintains the totals, which are unioned with each batch's
balls. Subtracting the later balls from the totals then gives the running score after every ball.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from wicketflow.operators.cleaning import all_not_null
from wicketflow.operators.joins import lookup_by_key, union_all
from wicketflow.operators.ordered import with_running_aggregates, sum_following
from wicketflow.storage import Location
from wicketflow.streaming.job import LiveJob

MILESTONES = [50, 100, 150, 200]

_INNINGS_KEY = ["match_id", "player_name"]
_ARRIVAL_ORDER = ["received_at", "event_id"]
_IS_TOTAL = "event_id IS NULL"


def start_milestone_alerts(job: LiveJob) -> StreamingQuery:
    """Add one alert per match, batter and milestone to ``milestone_alerts``."""
    stream = job.stream("milestone_alerts")
    alerts_table = job.folder.table(stream.table)
    balls = (
        stream.events("batting")
        .where(all_not_null(*_INNINGS_KEY))
        .select(*_INNINGS_KEY, "received_at", "event_id", "runs", "balls")
        .fillna(0, ["runs", "balls"])
    )
    totals = balls.groupBy(_INNINGS_KEY).agg(
        F.sum("runs").alias("runs"), F.sum("balls").alias("balls")
    )

    def write_batch(balls_and_totals: DataFrame, label: str) -> None:
        alerts = _milestones_reached(balls_and_totals)
        if alerts_table.exists():
            # Skip existing alerts: a score lowered by a correction can cross a milestone again.
            existing = lookup_by_key(
                alerts_table.read, balls_and_totals.where(_IS_TOTAL), _INNINGS_KEY
            )
            alerts = alerts.join(existing, [*_INNINGS_KEY, "milestone"], "left_anti")
        alerts_table.upsert(alerts.sortWithinPartitions(_INNINGS_KEY), label)

    return stream.for_each_batch(union_all([balls, totals]), write_batch)


def _milestones_reached(balls_and_totals: DataFrame) -> DataFrame:
    """Return the first ball in the batch at which each innings reaches each milestone."""
    is_total = expr(_IS_TOTAL)
    sign = when(is_total, 1).otherwise(-1)
    # The totals row sorts last, so the signed sum after a ball is the total minus the later balls.
    scores = with_running_aggregates(
        balls_and_totals,
        _INNINGS_KEY,
        [is_total, *_ARRIVAL_ORDER],
        runs_so_far=sum_following(sign * col("runs")),
        balls_so_far=sum_following(sign * col("balls")),
    )
    runs_before = col("runs_so_far") - col("runs")
    runs_after = col("runs_so_far")
    crossed = F.filter(
        lit(MILESTONES),
        lambda milestone: milestone.between(runs_before + 1, runs_after),
    )
    ball = struct(*_ARRIVAL_ORDER, "runs_so_far", "balls_so_far")
    return (
        scores.where(
            ~is_total & (runs_after >= MILESTONES[0]) & (runs_before < MILESTONES[-1])
        )
        .withColumn("milestone", explode(crossed))
        .groupBy(*_INNINGS_KEY, "milestone")
        .agg(F.min(ball).alias("first"))
        .select(
            *_INNINGS_KEY,
            "milestone",
            "first.event_id",
            "first.runs_so_far",
            "first.balls_so_far"
        )
    )


def stream_milestone_alerts(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Alert commentators when a batter first reaches 50, 100, 150 or 200 runs in a match.

    Runs accumulate in arrival order. An alert is not retracted if a correction lowers the score,
    and is never repeated. Returns ``milestone_alerts``.
    """
    job = LiveJob.catching_up(spark, source, target)
    return job.finish(start_milestone_alerts(job), "milestone_alerts")
