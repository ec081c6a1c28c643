"""Streaming job tests for micro-batches, restarts, late events and failed writes (synthetic data)."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, count_distinct

from tests.comparison import assert_meets_specification, assert_same_rows
from tests.scans import count_input_rows
from tests.tables import add_rows, at, make_message, window
from wicketflow.catalogue import JOBS, LIVE_QUERIES
from wicketflow.plans.scouting import archive_top_run_scorers
from wicketflow.schemas import column_names
from wicketflow.sources.feed import LATEST
from wicketflow.storage import files, read_table
from wicketflow.streaming import events, milestones, players, spells
from wicketflow.streaming.job import LiveJob, await_all
from wicketflow.streaming.progress import supervise, trigger_history

_JOBS_WITHOUT_LATE_DROPS = [
    "stream_match_summaries",
    "stream_match_state",
    "stream_scoreboard",
    "stream_live_scorecard",
    "stream_career_totals",
    "stream_feed_landing",
    "stream_milestone_alerts",
    "stream_bowling_spells",
]


@pytest.fixture
def job(spark, tmp_path) -> LiveJob:
    return LiveJob.catching_up(spark, tmp_path / "source", tmp_path / "target")


@pytest.fixture
def arrive(job) -> Callable:
    return partial(add_rows, job.source.root)


def _make_batting_message(minute: float, runs: int, name: str | None = "A") -> dict:
    return make_message("batting", minute, player_name=name, runs=runs, balls=1)


def _read_runs_per_window(job: LiveJob):
    return job.target.read("batting_stats").select("window_start", "total_runs")


def test_trigger_history_extends_beyond_recent_progress_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", "5")
    for number in range(30):
        (tmp_path / f"{number}.txt").write_text("line")
    lines_df = session.readStream.option("maxFilesPerTrigger", 1).text(
        f"{tmp_path}/*.txt"
    )
    job = LiveJob.catching_up(session, tmp_path, tmp_path / "target")
    writer = lines_df.writeStream.format("noop").trigger(availableNow=True)

    supervise(
        job,
        ((name, writer.start(checkpointLocation=f"{tmp_path}/{name}")) for name in "q"),
    )
    triggers_df = trigger_history(session, job.checkpoint).select(
        "batch_id", "input_rows"
    )
    assert_same_rows(triggers_df, [(batch_id, 1) for batch_id in range(30)])


@pytest.mark.parametrize("name", ["stream_dedup_batting", "stream_delivery_pairs"])
@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, tmp_path, name, chosen
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    if chosen:
        provider = f"org.apache.spark.sql.execution.streaming.state.{chosen}"
        session.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
    for table in ("batting_events", "bowling_events"):
        add_rows(tmp_path, table, [_make_event(0)])
    JOBS[name](session, tmp_path, tmp_path)
    [offset_log] = tmp_path.glob("checkpoints/*/offsets/0")
    assert (chosen or "RocksDBStateStoreProvider") in offset_log.read_text()


def test_reused_micro_batch_updates_state_once(job, arrive):
    arrive("batting_stats", [window(0, player_name="A", total_runs=10)])
    arrive("feed_messages", [_make_batting_message(0, 1)])
    query = players.start_career_totals(job, archive=job.source.root)

    assert_same_rows(job.finish(query, "career_totals"), [("A", 10, 1, 1, 11)])
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 1


def test_one_failing_query_stops_the_others(job, arrive):
    def fail_write(batch_df, label):
        raise OSError("this write fails on purpose")

    arrive("feed_messages", [_make_batting_message(0, 1)])
    live_job = replace(job, trigger="1 second")
    ok = live_job.stream("sound")
    failing = live_job.stream("broken")
    queries = [
        ok.append(ok.messages()),
        failing.for_each_batch(failing.messages(), fail_write),
    ]
    with pytest.raises(StreamingQueryException, match="on purpose"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def _make_event(minute: float, **columns: object) -> dict:
    return {"match_id": "m", "event_time": at(minute), **columns}


@pytest.mark.parametrize(
    ("name", "rows_per_ball"),
    [
        ("sliding_batting_windows", 3),
        ("batting_deduplication", 1),
        ("delivery_pairs", 2),
    ],
)
def test_state_older_than_watermark_is_evicted(job, arrive, name, rows_per_ball):
    for table in ("batting_events", "bowling_events"):
        arrive(table, [_make_event(60 * hour) for hour in range(10)])
    query = LIVE_QUERIES[name](job)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == rows_per_ball


def test_duplicates_and_late_events_are_dropped_after_restart(job, arrive):
    for minutes in ([0, 30, 30], [30, 31, 10]):
        arrive("batting_events", [_make_event(minute, runs=1) for minute in minutes])
        deduped_df = job.finish(
            events.start_batting_deduplication(job), "distinct_batting_events"
        )
    assert_same_rows(deduped_df.select("event_time"), [[at(0)], [at(30)], [at(31)]])


def test_backlog_is_deduplicated_without_entering_state_store(job, arrive):
    arrive("batting_events", [_make_event(minute) for minute in range(101)] * 2)
    query = events.start_batting_deduplication(job)
    supervise(job, {"distinct": query})
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 16

    arrive(
        "batting_events",
        [_make_event(minute) for minute in (3, 84.5, 85, 86, 86.5, 100, 101)],
    )
    supervise(job, {"distinct": events.start_batting_deduplication(job)})
    deduped_df = job.target.read("distinct_batting_events").select("event_time")
    assert_same_rows(deduped_df, [[at(minute)] for minute in (*range(102), 86.5)])
    triggers_df = trigger_history(job.spark, job.checkpoint).where("input_rows > 0")
    assert_same_rows(triggers_df.select("input_rows", "late_rows"), [(202, 0), (7, 3)])


def test_backlog_is_joined_without_entering_state_store(job, arrive):
    arrive("batting_events", [_make_event(minute) for minute in (0, *range(121))])
    arrive(
        "bowling_events",
        [*map(_make_event, range(101)), _make_event(500, match_id=None)],
    )
    query = events.start_delivery_pairs(job)
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 36 + 16

    arrive("batting_events", map(_make_event, (3, 86)))
    arrive("bowling_events", map(_make_event, (3, 101)))
    pairs = job.finish(events.start_delivery_pairs(job), "delivery_pairs")
    assert_same_rows(
        pairs.select("event_time"), [[at(minute)] for minute in (0, 86, *range(102))]
    )


def test_backlog_join_reads_each_side_without_scanning_the_other(job, arrive):
    for table in ("batting_events", "bowling_events"):
        arrive(table, map(_make_event, range(1000)))
    rows_read = count_input_rows(
        job.spark, lambda: events.start_delivery_pairs(job).awaitTermination()
    )
    # Expect three scans: compute the cutoff, join the events before it, and ingest those after it.
    assert 0 < rows_read < 3.1 * 2000
    assert job.target.read("delivery_pairs").count() == 1000


def test_stream_skips_processed_backlog_files_but_reads_late_files(job, arrive):
    old_files = [
        [_make_event(0), _make_event(1)],
        [_make_event(84.5), _make_event(500, match_id=None), {}],
    ]
    recent_files = [[_make_event(2), _make_event(85)], [_make_event(100)]]
    for file_batch in (
        [*old_files, *recent_files],
        [[_make_event(3)], [_make_event(90)]],
    ):
        for rows in file_batch:
            arrive("batting_events", rows)
            arrive("bowling_events", rows)
        supervise(job, {"pairs": events.start_delivery_pairs(job)})

    pairs = job.target.read("delivery_pairs").select("event_time")
    assert_same_rows(pairs, [[at(minute)] for minute in (0, 1, 2, 84.5, 85, 90, 100)])
    triggers_df = trigger_history(job.spark, job.checkpoint).where("input_rows > 0")
    assert_same_rows(triggers_df.select("input_rows", "late_rows"), [(6, 0), (4, 2)])


def test_backlog_join_keeps_duplicates_and_excludes_null_keys(job, arrive):
    valid_key_rows = [
        _make_event(0, event_id=1),
        _make_event(0, event_id=1),
        _make_event(0),
        _make_event(1, match_id=""),
    ]
    null_key_rows = [_make_event(2, match_id=None), _make_event(3, event_time=None), {}]
    for table in ("batting_events", "bowling_events"):
        for rows in (valid_key_rows, null_key_rows, [], [_make_event(60)] * 2):
            arrive(table, rows)
    pairs = events.stream_delivery_pairs(job.spark, job.source.root)
    assert pairs.count() == 9 + 1 + 4
    assert_meets_specification(
        pairs.dtypes, pairs, events.stream_delivery_pairs, job.source.root
    )


def test_backlog_join_is_exactly_once_after_partial_write_failure(job, arrive):
    original_move = files.move

    def move_and_fail(spark, path, destination):
        original_move(spark, path, destination)
        if path.startswith(job.folder.root):
            raise OSError("this move fails on purpose")

    for table in ("batting_events", "bowling_events"):
        arrive(table, map(_make_event, (-(10**8), 0, 60)))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "move", move_and_fail)
        with pytest.raises(StreamingQueryException, match="on purpose"):
            events.start_delivery_pairs(job).awaitTermination()
    for table in ("batting_events", "bowling_events"):
        arrive(table, map(_make_event, (0, 50, 600)))
    pairs = job.finish(
        events.start_delivery_pairs(replace(job, start=LATEST)), "delivery_pairs"
    )
    assert_same_rows(
        pairs.select("event_time"), [[at(m)] for m in (-(10**8), 0, 50, 60, 600)]
    )


def test_hot_keys_are_split_across_partitions_and_joined_in_either_arrival_order(
    job, arrive
):
    for batting_minute, bowling_minute, row_count in ((0, 1, 2000), (1, 0, 1)):
        arrive("batting_events", [_make_event(batting_minute, runs=1)] * row_count)
        arrive(
            "bowling_events", [_make_event(bowling_minute, runs_conceded=3)] * row_count
        )
        query = events.start_delivery_pairs(
            job, archive=job.source.root if row_count > 1 else None
        )
        pairs = job.finish(query, "delivery_pairs")

    file_count = count_distinct("_metadata.file_name")
    per_ball_df = pairs.groupBy("event_time", "extras").agg(count("*"), file_count > 2)
    assert_same_rows(per_ball_df, [(at(0), 2, 2000, True), (at(1), 2, 2000, True)])


def test_milestone_alert_is_emitted_once_despite_score_correction(job, arrive):
    for runs in ([45, 6, -4], [4, 100]):
        arrive(
            "batting_events",
            [_make_event(0, player_name="A", runs=r, balls=1) for r in runs],
        )
        alerts_df = job.finish(
            milestones.start_milestone_alerts(job), "milestone_alerts"
        )
    stats_df = alerts_df.select("milestone", "runs_so_far", "balls_so_far")
    assert_same_rows(stats_df, [(50, 51, 2), (100, 151, 5), (150, 151, 5)])


def test_late_event_merges_two_spells(job, arrive):
    def ingest_and_get_spells(*minutes: float):
        arrive(
            "bowling_events",
            [_make_event(minute, bowler_name="B") for minute in minutes],
        )
        spells_df = spells.stream_bowling_spells(job.spark, job.source.root, job.target)
        return spells_df.select("first_ball", "last_ball", "deliveries")

    last_spell = (at(30.1), at(30.1), 1)
    assert_same_rows(
        ingest_and_get_spells(0, 20, 30.1),
        [(at(0), at(0), 1), (at(20), at(20), 1), last_spell],
    )
    assert_same_rows(ingest_and_get_spells(10), [(at(0), at(20), 3), last_spell])
    assert_same_rows(ingest_and_get_spells(-5), [(at(-5), at(20), 4), last_spell])

    latest_dir = max(Path(job.folder.path("bowling_spells")).iterdir())
    rewritten_df = job.spark.read.parquet(str(latest_dir)).select(
        "first_ball", "deliveries"
    )
    assert_same_rows(rewritten_df, [(at(-5), 4), (at(0), 0)])


def test_stream_append_rejects_existing_table_it_did_not_write(job, arrive):
    arrive("batting_events", [_make_event(0)])
    add_rows(job.folder.root, "batting_events", [_make_event(0)])
    stream = job.stream("batting_events")
    with pytest.raises(FileExistsError, match="batting_events.parquet"):
        stream.append(stream.events("batting"))


def test_feed_landing_is_exactly_once_after_partial_write_failure(job, arrive):
    arrive(
        "feed_messages",
        [
            {**_make_batting_message(0, day), "received_at": at(day * 24 * 60)}
            for day in (1, 2)
        ],
    )
    original_move = files.move

    def move_and_fail(spark, path, destination):
        original_move(spark, path, destination)
        if path.startswith(job.folder.root):
            raise OSError("this move fails on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "move", move_and_fail)
        with pytest.raises(StreamingQueryException, match="on purpose"):
            events.start_feed_landing(job).awaitTermination()
    query = events.start_feed_landing(job)
    assert_same_rows(job.finish(query, "batting_events").select("runs"), [[1], [2]])
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2
