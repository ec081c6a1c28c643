"""Event-level streaming jobs: feed landing, deduplication, and the batting-bowling join."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    isnotnull,
    lit,
    to_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from wicketflow.operators.joins import hot_keys, salt_columns, union_all
from wicketflow.operators.messages import split_by_archive, decode_all
from wicketflow.operators.windows import WATERMARK_COLUMN, with_event_watermark
from wicketflow.runtime import run_concurrently
from wicketflow.schemas import ARCHIVES, DISCIPLINES
from wicketflow.storage import Location, read_table
from wicketflow.storage.archive import Archive
from wicketflow.streaming.backlog import process_backlog, events_from_cutoff
from wicketflow.streaming.job import LiveJob, TableStream

_EVENT_DEDUP_KEY = [
    "player_name",
    "runs",
    "balls",
    "match_id",
    "event_time",
    "event_type",
]
_BALL_KEY = ["match_id", "event_time"]
_PAIRED_COLUMNS = {
    "batting": ["player_name", "runs"],
    "bowling": ["bowler_name", "wickets", "runs_conceded"],
}


def start_feed_landing(job: LiveJob) -> StreamingQuery:
    """Append each topic to its archive table, and all other messages to ``rejected_messages``.

    The feed is read and parsed once, and every message is stored once. The target can then serve as
    the source of the other jobs.
    """
    stream = job.stream("feed_landing")
    archives = {
        name: Archive(job.folder, name)
        for name in (*ARCHIVES.values(), "rejected_messages")
    }

    def write_batch(decoded: DataFrame, label: str) -> None:
        outputs = split_by_archive(decoded)
        run_concurrently(
            job.spark, lambda name: archives[name].append(outputs[name], label), outputs
        )

    return stream.for_each_batch(decode_all(stream.messages()), write_batch)


def start_batting_deduplication(job: LiveJob) -> StreamingQuery:
    """Deduplicate batting events and append them to ``distinct_batting_events``.

    ``dropDuplicates`` would shuffle all duplicates of an event to one task, whereas an aggregation
    combines them map-side first. An event is new if all its occurrences are in the same batch.
    Only backlog events within the watermark delay of the backlog's end are kept in state.
    """
    stream = job.stream("distinct_batting_events")
    append = job.folder.table(stream.table).append
    backlog = stream.events("batting").select(_EVENT_DEDUP_KEY)
    cutoff = process_backlog(
        stream, [backlog], lambda events: events.distinct(), append
    )
    new_events = (
        with_event_watermark(
            events_from_cutoff(stream, "batting", cutoff), job.windowing.lateness
        )
        .withColumn("batch_time", current_timestamp())
        .groupBy(WATERMARK_COLUMN, *_EVENT_DEDUP_KEY)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .select(_EVENT_DEDUP_KEY)
    )
    return stream.for_each_batch(new_events, append)


def _find_hot_ball_keys(stream: TableStream, archive: Location | None) -> list[Row]:
    """Find the hot ball keys in the archive for each event ``kind``.

    They determine how the join state is partitioned, so they are computed once and stored with it.
    """
    spark = stream.job.spark

    def compute_hot_keys() -> DataFrame:
        hot_key_rows = [
            (key_hash, num_salts, discipline.label)
            for discipline in (() if archive is None else DISCIPLINES)
            for key_hash, num_salts in hot_keys(
                read_table(spark, archive, discipline.events), xxhash64(*_BALL_KEY)
            ).items()
        ]
        return spark.createDataFrame(
            hot_key_rows, "key_hash bigint, shares bigint, kind string"
        )

    return stream.start.remembered(spark, "flooded_balls", compute_hot_keys).collect()


def start_delivery_pairs(
    job: LiveJob, archive: Location | None = None
) -> StreamingQuery:
    """Join batting and bowling events on match and event time, appending to ``delivery_pairs``.

    Event time is part of the join key, so a high-volume match already spreads across all tasks. If
    the job starts from the backlog in ``archive``, keys skewed by mass re-sends are also salted.
    Only backlog events that can still be matched within the watermark are kept in state.
    """
    stream = job.stream("delivery_pairs")
    join_events = partial(
        _join_batting_and_bowling, flooded=_find_hot_ball_keys(stream, archive)
    )

    def append(pairs: DataFrame, label: str) -> None:
        Archive(job.folder, stream.table, by_day=False).append(pairs, label)

    backlog = [
        stream.events(kind)
        .select("event_id", *_BALL_KEY, *columns)
        .where(isnotnull("match_id"))
        for kind, columns in _PAIRED_COLUMNS.items()
    ]
    cutoff = process_backlog(
        stream, backlog, partial(join_events, on=_BALL_KEY), append
    )
    batting, bowling = (
        with_event_watermark(
            events_from_cutoff(stream, kind, cutoff), job.windowing.lateness
        )
        for kind in _PAIRED_COLUMNS
    )
    pairs = join_events(batting, bowling, on=[*_BALL_KEY, WATERMARK_COLUMN])
    if cutoff is None:
        return stream.append(pairs)
    # Spark's file sink would hide the backlog pairs, which are not in its metadata log.
    return stream.for_each_batch(pairs, append, mode="append")


def _join_batting_and_bowling(
    batting: DataFrame, bowling: DataFrame, on: list[str], flooded: list[Row]
) -> DataFrame:
    def build_salts(kind: str) -> tuple[Column, Column]:
        salt_counts = {row.key_hash: row.shares for row in flooded if row.kind == kind}
        return salt_columns(xxhash64(*_BALL_KEY), salt_counts, spread_by=["event_id"])

    def add_salts(events: DataFrame, kind: str, other_kind: str) -> DataFrame:
        (own_salt, _), (_, all_salts) = build_salts(kind), build_salts(other_kind)
        return events.select(
            col("event_id").alias(f"{kind}_event_id"),
            own_salt.alias(f"{kind}_salt"),
            all_salts.alias(f"{other_kind}_salt"),
            *on,
            *_PAIRED_COLUMNS[kind],
        )

    left = add_salts(batting, "batting", "bowling")
    right = add_salts(bowling, "bowling", "batting")
    return left.join(right, [*on, "batting_salt", "bowling_salt"]).select(
        "batting_event_id",
        "bowling_event_id",
        "match_id",
        "event_time",
        "player_name",
        "bowler_name",
        "runs",
        "wickets",
        (col("runs_conceded").cast("long") - col("runs")).alias("extras"),
    )


def stream_feed_landing(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Ingest the raw feed into typed archive tables, partitioned by arrival date.

    Messages that are not JSON objects or have an unknown topic go to ``rejected_messages``
    instead. Returns the landed and rejected counts per topic and day, computed from the output
    tables.
    """
    job = LiveJob.catching_up(spark, source, target)
    start_feed_landing(job).awaitTermination()
    landed = [
        job.target.read(t).withColumn("topic", lit(topic))
        for topic, t in ARCHIVES.items()
    ]
    written = union_all([job.target.read("rejected_messages"), *landed])
    return written.groupBy("topic", to_date("received_at").alias("received_day")).agg(
        count("event_id").alias("landed"),
        count("message_id").alias("rejected"),
        count_distinct("match_id").alias("matches"),
    )


def stream_dedup_batting(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Remove the duplicates that scorers send when unsure whether a batting event arrived.

    Events are duplicates if they match on everything but their id and arrival time, so identical
    balls in the same second collapse into one. Returns ``distinct_batting_events``.
    """
    job = LiveJob.catching_up(spark, source, target)
    return job.finish(start_batting_deduplication(job), "distinct_batting_events")


def stream_delivery_pairs(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Join the batting and bowling streams to get the batter, bowler and extras of each delivery.

    This is an inner join on match and event time: re-sent events are joined too, and unmatched
    events are dropped. Returns ``delivery_pairs``.
    """
    job = LiveJob.catching_up(spark, source, target)
    return job.finish(start_delivery_pairs(job, archive=source), "delivery_pairs")
