"""Tests for match commentary generation. All matches and players are synthetic."""

from collections import defaultdict
from datetime import date
from random import Random

from tests.comparison import assert_same_rows, fetch
from tests.tables import add_rows, at
from wicketflow.analysis import commentary
from wicketflow.analysis.commentary import match_commentary
from wicketflow.runtime import materialize
from wicketflow.schemas import ARCHIVES


def test_every_match_has_ordered_commentary_from_preview_to_result(runs):
    match_ids_sql = " UNION ".join(
        f"SELECT match_id FROM {table}" for table in ARCHIVES.values()
    )
    match_lines = defaultdict(list)
    for line in sorted(runs.rows(match_commentary), key=lambda line: line.line_no):
        match_lines[line.match_id].append(line)

    assert match_lines.keys() == {
        match for (match,) in fetch(match_ids_sql, runs.folder)
    } - {None}
    for lines in match_lines.values():
        preview, *in_play, result = lines
        assert [line.line_no for line in lines] == list(range(1, len(lines) + 1))
        assert (preview.kind, result.kind) == ("preview", "result")
        assert [line.event_time for line in in_play] == sorted(
            line.event_time for line in in_play
        )
        assert not any("null" in line.commentary for line in lines)


def test_commentary_follows_event_order_and_deduplicates_events(spark, tmp_path):
    def make_event(minute: int, **columns: object) -> dict:
        return {"match_id": "m", "event_time": at(minute), **columns}

    deliveries = [(1, 1), (2, 4), (2, 4), (3, 41), (4, 6), (5, 0)]
    scores = [(6, 5, 52), (7, 20, 150), (8, 1, 3), (9, 19, 151)]
    tables = {
        "batting_events": [
            make_event(m, player_name="Ada", runs=runs) for m, runs in deliveries
        ],
        "bowling_events": [
            make_event(m, bowler_name="Bo", wickets=m // 5) for m in (1, 2, 5)
        ],
        "match_stats": [
            make_event(m, overs_completed=o, total_score=s) for m, o, s in scores
        ],
        "match_details": [
            {"match_id": "m", "team1": "Ants", "team2": "Wrong"},
            {
                "match_id": "m",
                "match_date": date(2026, 4, 8),
                "venue": "the Oval",
                "team1": "Ants",
                "team2": "Bees",
                "toss_winner": "Ants",
                "match_winner": "Bees",
                "result_type": "normal",
            },
        ],
    }
    for table, rows in tables.items():
        add_rows(tmp_path, table, rows)

    lines = [
        row.commentary
        for row in match_commentary(spark, tmp_path).sort("line_no").collect()
    ]
    preview, four, six, fifty, wicket, *rest = lines
    assert (
        preview == "Ants against Bees at the Oval on 8 April 2026. Ants won the toss."
    )
    assert "Ada" in four and "Bo" in four
    assert "six" in six.lower() and "the bowler" in six
    assert fifty == "That is 50 for Ada, from 4 balls."
    assert "wicket" in wicket.lower()
    assert rest == [
        "The score is 52 after 5 overs, on course for 208.",
        "The innings closes on 150, so the target is 151.",
        "The chase ends on 151.",
        "Bees win.",
    ]


def test_commentary_handles_tied_timestamps_and_third_innings(spark, tmp_path):
    ball_key = {"match_id": "m", "event_time": at(0)}
    scores = [(1, 20, 150), (2, 19, 150), (3, 1, 12)]
    tables = {
        "batting_events": [
            {**ball_key, "player_name": "Ada", "runs": runs} for runs in (40, 4, 6)
        ],
        "bowling_events": [
            {**ball_key, "bowler_name": name, "wickets": 0} for name in ("Bo", "Cy")
        ],
        "match_stats": [
            {
                "match_id": "m",
                "event_time": at(minute),
                "overs_completed": overs,
                "total_score": runs,
            }
            for minute, overs, runs in scores
        ],
        "match_details": [],
    }
    for table, rows in tables.items():
        add_rows(tmp_path, table, rows)

    lines = match_commentary(spark, tmp_path).sort("line_no").collect()
    assert [line.kind for line in lines[1:4]] == ["boundary", "boundary", "milestone"]
    assert not any("Bo" in line.commentary or "Cy" in line.commentary for line in lines)
    assert lines[3].commentary == "That is 50 for Ada, from 3 balls."
    assert lines[-2].commentary == "Innings 3 closes on 12."


def test_events_without_commentary_are_not_materialized(spark, tmp_path, monkeypatch):
    events = [{"match_id": f"m{n % 100}", "event_time": at(n)} for n in range(3000)]
    for table in ARCHIVES.values():
        add_rows(tmp_path, table, events if table.endswith("_events") else [])
    add_rows(tmp_path, "batting_events", [{**events[0], "runs": 4}])
    session = spark.newSession()
    materialized_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        if df.sparkSession is session:
            materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(commentary, "materialize", materialize_spy)
    assert match_commentary(session, tmp_path).count() == 201
    assert sum(materialized_counts) == 1 + 201


def test_commentary_is_identical_with_and_without_skew_handling(
    spark, tmp_path, monkeypatch
):
    rng = Random(0)
    choices = {
        "match_id": ["m", "m", "n", None],
        "event_time": [None, *map(at, range(150))],
        "player_name": ["Ada", "Ada", "Al", "", None],
        "bowler_name": ["Bo", "Bo", "Cy", None],
        "runs": [None, -4, 0, 1, 4, 6, 30],
        "wickets": [None, 0, 1],
    }
    for table in ARCHIVES.values():
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(500)
        ]
        add_rows(tmp_path, table, rows + rows[:50] if table.endswith("_events") else [])

    def mark_all_keys_hot(events, match_hash):
        return {key: 2 for (key,) in events.select(match_hash).collect()}

    monkeypatch.setattr(commentary, "hot_keys", mark_all_keys_hot)
    skew_handled_df = match_commentary(spark, tmp_path)
    monkeypatch.setattr(commentary, "hot_keys", lambda events, match_hash: {})
    assert_same_rows(match_commentary(spark, tmp_path), skew_handled_df)
    assert {"boundary", "milestone", "wicket"} < {
        line.kind for line in skew_handled_df.collect()
    }
