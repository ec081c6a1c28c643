"""Match-level streaming jobs.

These jobs use no watermark: a late score is still counted, but never overwrites a newer one.
Their state holds one small row per match.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_string, struct
from pyspark.sql.streaming import StreamingQuery

from wicketflow.functions.rates import projected_total
from wicketflow.operators.cleaning import all_not_null
from wicketflow.operators.joins import lookup_by_key
from wicketflow.operators.matches import latest_match_details
from wicketflow.operators.messages import decode
from wicketflow.sources.feed import EARLIEST
from wicketflow.storage import Location, read_table
from wicketflow.streaming.job import LiveJob

# Format string and fields of the one-line match summary.
_SUMMARY_FORMAT = "Match ID: %s | %s vs %s at %s | Winner: %s (%s)"
_SUMMARY_FIELDS = ("match_id", "team1", "team2", "venue", "match_winner", "result_type")


def _latest_row_struct(tiebreaker: str, *columns: str) -> Column:
    """Return ``event_time`` and ``columns`` of a group's latest row as the struct ``newest``."""
    return F.max(struct("event_time", tiebreaker, *columns)).alias("newest")


def start_match_summaries(job: LiveJob) -> StreamingQuery:
    """Append a line per match details message to ``match_summaries``, starting at the earliest."""
    stream = replace(job, start=EARLIEST).stream("match_summaries")
    details = decode(stream.messages("match_details"), "match_details").where(
        "is_object"
    )
    summary = format_string(_SUMMARY_FORMAT, *_SUMMARY_FIELDS)
    return stream.append(
        details.select("message_id", "match_id", summary.alias("summary"))
    )


def start_match_state(job: LiveJob) -> StreamingQuery:
    """Upsert the latest score message of each match into ``match_state``."""
    stream = job.stream("match_state")
    metrics = ("total_score", "run_rate", "overs_completed")
    state = (
        decode(stream.messages("match_stats"), "match_stats")
        .where(all_not_null("match_id", "event_time"))
        .groupBy("match_id")
        .agg(_latest_row_struct("message_id", *metrics), count("*").alias("updates"))
        .select("match_id", "newest.*", "updates")
    )
    return stream.upsert(state.select("match_id", *metrics, "event_time", "updates"))


def start_scoreboard(job: LiveJob, archive: Location) -> StreamingQuery:
    """Upsert the score, teams, venue and projected total of each match into ``scoreboard``.

    The match details in ``archive`` are reloaded for each batch, so corrections appear with the
    match's next score update.
    """
    stream = job.stream("scoreboard")
    metrics = ("total_score", "overs_completed")
    detail_columns = ("team1", "team2", "venue")
    scores = (
        stream.events("match_stats")
        .where(all_not_null("match_id", "event_time", *metrics))
        .groupBy("match_id")
        .agg(_latest_row_struct("event_id", *metrics))
        .select("match_id", "newest.*")
        .withColumn("projected_total", projected_total(*metrics))
    )

    def write_batch(updates: DataFrame, label: str) -> None:
        details = latest_match_details(
            read_table(job.spark, archive, "match_details"), *detail_columns
        )
        enriched = updates.join(
            lookup_by_key(details.where, updates, ["match_id"]), "match_id", "left"
        )
        columns = (
            "match_id",
            *detail_columns,
            *metrics,
            "event_time",
            "projected_total",
        )
        job.target.table(stream.table).upsert(enriched.select(*columns), label)

    return stream.for_each_batch(scores, write_batch)


def stream_match_summaries(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Write a one-line summary for each match details message in the feed.

    Missing fields are rendered as ``null``, and payloads that are not JSON objects are skipped.
    Corrections get their own line, so a match can have several. Returns ``match_summaries``.
    """
    job = LiveJob.catching_up(spark, source, target)
    return job.finish(start_match_summaries(job), "match_summaries")


def stream_match_state(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Compute each match's latest score, run rate and overs from the available score messages.

    All metrics come from the message with the latest event time, even if its score is lower, as
    when a new innings begins. ``updates`` is the message count. Returns ``match_state``.
    """
    job = LiveJob.catching_up(spark, source, target)
    return job.finish(start_match_state(job), "match_state")


def stream_scoreboard(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Enrich each match's latest score with its teams, venue and projected total.

    The projection extrapolates the current run rate to 20 overs. A match with no match details has
    null teams and venue. Returns ``scoreboard``.
    """
    job = LiveJob.catching_up(spark, source, target)
    return job.finish(start_scoreboard(job, archive=source), "scoreboard")
