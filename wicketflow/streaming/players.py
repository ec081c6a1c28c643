"""Streaming match and career totals per player. No watermark is set, so late events still count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from wicketflow.functions.rates import economy_rate, strike_rate, total
from wicketflow.operators.cleaning import all_not_null
from wicketflow.operators.joins import lookup_by_key
from wicketflow.operators.messages import decode
from wicketflow.schemas import BATTING
from wicketflow.storage import Location, read_table
from wicketflow.streaming.job import LiveJob


def start_live_scorecard(job: LiveJob) -> StreamingQuery:
    """Upsert each player's batting and bowling stats per match into ``live_scorecard``."""
    stream = job.stream("live_scorecard")
    runs = total("runs")
    balls = total("balls")
    conceded = total("runs_conceded")
    deliveries = count("bowler_name")
    scorecard = (
        decode(stream.messages("batting", "bowling"), "batting", "bowling")
        .withColumn("player_name", coalesce("player_name", "bowler_name"))
        .where(all_not_null("match_id", "player_name"))
        .groupBy("match_id", "player_name")
        .agg(
            runs.alias("runs"),
            balls.alias("balls"),
            strike_rate(runs, balls).alias("strike_rate"),
            deliveries.alias("deliveries"),
            total("wickets").alias("wickets"),
            conceded.alias("runs_conceded"),
            economy_rate(conceded, deliveries).alias("economy_rate"),
        )
    )
    return stream.upsert(scorecard)


def _career_totals(players: DataFrame) -> DataFrame:
    metrics = ["stored_runs", "live_events", "live_runs"]
    career_runs = (col("stored_runs") + col("live_runs")).alias("career_runs")
    return players.fillna(0, metrics).select("player_name", *metrics, career_runs)


def start_career_totals(job: LiveJob, archive: Location) -> StreamingQuery:
    """Maintain each player's career runs, as of the latest ball, in ``career_totals``.

    The first run seeds the table from the batting windows in ``archive``; after that, only the
    players in each batch are upserted. The feed must not overlap with those windows.
    """
    stream = job.stream("career_totals")
    serving_table = job.target.table(stream.table)
    has_player_name = isnotnull("player_name")

    def compute_historical_totals() -> DataFrame:
        windows = read_table(job.spark, archive, BATTING.stats).where(has_player_name)
        stored_runs = F.sum("total_runs").alias("stored_runs")
        return windows.groupBy("player_name").agg(stored_runs).sort("player_name")

    historical_totals = stream.start.remembered(
        job.spark, "stored_runs", compute_historical_totals
    )
    if not serving_table.exists():
        live_defaults = dict.fromkeys(("live_events", "live_runs"), lit(0).cast("long"))
        serving_table.replace(
            _career_totals(historical_totals.withColumns(live_defaults))
        )

    live_totals = (
        decode(stream.messages("batting"), "batting")
        .where(has_player_name)
        .groupBy("player_name")
        .agg(count("*").alias("live_events"), F.sum("runs").alias("live_runs"))
    )

    def write_batch(updates: DataFrame, label: str) -> None:
        matched_history = lookup_by_key(
            historical_totals.where, updates, ["player_name"]
        )
        players = updates.join(matched_history, "player_name", "left")
        serving_table.upsert(_career_totals(players), label)

    return stream.for_each_batch(live_totals, write_batch)


def stream_live_scorecard(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Aggregate the available batting and bowling messages into stats per player and match.

    Events require a match id and a player name, but no event time. The economy rate is per six
    balls actually bowled. Returns ``live_scorecard``.
    """
    job = LiveJob.catching_up(spark, source, target)
    return job.finish(start_live_scorecard(job), "live_scorecard")


def stream_career_totals(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Add the live batting feed to the historical totals to get career runs as of the latest ball.

    Each non-null player name in either source gets a row, with historical and live runs in
    separate columns. Returns ``career_totals``.
    """
    job = LiveJob.catching_up(spark, source, target)
    return job.finish(start_career_totals(job, archive=source), "career_totals")
