"""Batch jobs for the raw feed and the event archive: decoding, validation and replay."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wicketflow.operators.cleaning import validate_batting
from wicketflow.operators.joins import union_all
from wicketflow.operators.messages import (
    decode,
    encode,
    find_invalid_messages,
    coalesce_balls_field,
)
from wicketflow.runtime import run_concurrently, new_folder
from wicketflow.schemas import ARCHIVES, BATTING, BOWLING
from wicketflow.sources.feed import FileFeed, read_messages
from wicketflow.storage import (
    Location,
    open_folder,
    open_store,
    read_table,
    replace_table,
)

log = logging.getLogger(__name__)


def decode_event_messages(spark: SparkSession, source: Location) -> DataFrame:
    """Parse the JSON payloads of all batting, bowling and score messages into typed columns.

    Returns one row per message. Unparseable fields are null, as are all fields of a payload that
    is not a complete JSON object. ``balls_faced`` is accepted as an alias for ``balls``.
    """
    messages = read_messages(spark, source)
    return coalesce_balls_field(
        decode(messages, "batting", "bowling", "match_stats")
    ).select(
        "message_id",
        "topic",
        BATTING.name,
        *BATTING.event_figures,
        BOWLING.name,
        *BOWLING.event_figures,
        "total_score",
        "run_rate",
        "overs_completed",
        "match_id",
        "event_type",
        "event_time",
    )


def decode_match_details(spark: SparkSession, source: Location) -> DataFrame:
    """Parse the JSON payloads of all match details messages into typed columns.

    Returns one row per message, with null for unparseable fields. Umpire order is preserved.
    """
    decoded = decode(read_messages(spark, source), "match_details")
    return decoded.drop("topic", "received_at", "payload", "is_object")


def feed_quarantine(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Return the batting and bowling messages that are fully or partly invalid, with the reason.

    The messages are written to the ``feed_quarantine`` table with their raw payloads.
    """
    invalid = find_invalid_messages(read_messages(spark, source))
    return replace_table(target, "feed_quarantine", invalid).select(
        "message_id", "topic", "reason"
    )


def archived_messages(spark: SparkSession, source: Location) -> DataFrame:
    """Encode all four archive tables as feed messages, ready to publish."""
    return union_all(
        encode(read_table(spark, source, table), topic)
        for topic, table in ARCHIVES.items()
    )


def encode_event_messages(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Encode archived events as JSON messages, routed by topic, for replay into streaming jobs.

    Each run writes a new folder under ``replays`` that a streaming job can use as its source.
    """
    folder = new_folder(open_folder(spark, target).path("replays"))
    FileFeed(folder).publish(archived_messages(spark, source))
    log.info("Wrote the replay to %s.", folder)
    return read_table(spark, folder, "feed_messages").select(
        "topic", col("message_id").alias("event_id"), col("payload").cast("string")
    )


def clean_batting_events(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Apply the streaming job's validation and cleaning rules to the batting archive.

    Writes accepted events to ``clean_batting_events`` and the rest to ``dropped_batting_events``.
    Returns every event with its ``verdict``.
    """
    validated = validate_batting(read_table(spark, source, BATTING.events))
    is_dropped = col("verdict") == "dropped"
    table_filters = {
        "clean_batting_events": ~is_dropped,
        "dropped_batting_events": is_dropped,
    }
    store = open_store(spark, target)
    written = run_concurrently(
        spark,
        lambda name: replace_table(store, name, validated.where(table_filters[name])),
        table_filters,
    )
    return union_all(written).select(
        "event_id", "player_name", "runs", "balls", "verdict"
    )
