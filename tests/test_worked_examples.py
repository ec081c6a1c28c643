"""Test every analysis query on a small synthetic dataset against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows
from tests.tables import NOON, add_rows, at, window
from wicketflow.catalogue import JOBS
from wicketflow.runtime import run_concurrently
from wicketflow.specifications import specification

_MAY_DATES = [date(2020, 5, day) for day in (1, 2, 3, 4)]


def _make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


_INPUT_TABLES = {
    "batting_events": _make_rows(
        "event_id match_id player_name runs balls event_time received_at",
        (1, "m1", "Ada", 4, 1, at(0), at(0)),
        (2, "m1", "Ada", -1, 0, at(2), at(2)),
        (3, "m2", "Ada", 6, 1, at(60), at(60)),
        (4, "m2", "Ada", 1, 1, at(61), at(61)),
        (5, "m1", "Cy", 2, 1, at(1), at(62)),
    ),
    "bowling_events": _make_rows(
        "event_id match_id bowler_name wickets runs_conceded event_time received_at",
        (1, "m1", "Bo", 0, 5, at(0), at(0)),
        (2, "m1", "Bo", 1, 2, at(1), at(40)),
        (3, "m2", "Bo", 0, 6, at(60), at(60)),
    ),
    "match_stats": _make_rows(
        "match_id overs_completed total_score event_time",
        ("m1", 6, 6, at(1)),
        ("m1", 16, 9, at(5)),
    ),
    "match_details": _make_rows(
        "match_id match_date venue team1 team2 toss_winner match_winner result_type umpires",
        ("m1", _MAY_DATES[0], "Wrong", "Ants", "Bees", "Ants", "Bees", "normal", ["X"]),
        (
            "m1",
            _MAY_DATES[0],
            "Oval",
            "Ants",
            "Bees",
            "Ants",
            "Ants",
            "normal",
            ["U", "V"],
        ),
        (
            "m2",
            _MAY_DATES[1],
            "Oval",
            "Bees",
            "Ants",
            "Bees",
            "Ants",
            "super over",
            ["V", "U", "U"],
        ),
        (
            "m3",
            _MAY_DATES[2],
            "Park",
            "Bees",
            "Cats",
            "Cats",
            "Cats",
            "tie",
            ["U", "W"],
        ),
        (
            "m4",
            _MAY_DATES[3],
            "Park",
            "Dogs",
            "Eels",
            "Dogs",
            None,
            "no result",
            ["Z", None],
        ),
    ),
    "batting_cards": _make_rows(
        "match_id season team player_name runs balls_faced",
        ("m1", 2018, "Ants", "Ada", 30, 20),
        ("m3", 2020, "Ants", "Ada", 10, 30),
        ("m9", 2020, "Ants", "Cy", 12, 0),
    ),
    "bowling_cards": _make_rows(
        "season team bowler_name wickets conceded overs",
        (2018, "Ants", "Bo", 1, 17, Decimal("3.4")),
        (2020, "Ants", "Bo", 3, 29, Decimal("4.0")),
        (2020, "Ants", "Ada", 0, 6, Decimal("0.0")),
    ),
    "batting_stats": [
        window(0, player_name=name, total_runs=runs)
        for name, runs in [("Ada", 6), ("Ada", 4), ("Cy", 10), (" ADA", 1)]
    ],
    "bowling_stats": [window(0, bowler_name="Bo", total_wickets=2)],
    "feed_messages": _make_rows(
        "topic payload received_at",
        ("batting", b'{"runs":4}', at(0)),
        ("batting", b'{"runs":"4"}', at(1)),
        ("batting", b'{"runs":1}', at(1)),
        ("batting", None, at(60)),
    ),
}

_EXPECTED_RESULTS = {
    "batter_bowler_matchups": [
        ("Ada", "Bo", 2, 2, 10, 0, 500.0),
        ("Cy", "Bo", 1, 1, 2, 1, 200.0),
    ],
    "batting_by_phase": [
        ("Ada", "opening", 1, 4, 1, 400.0),
        ("Ada", "closing", 1, -1, 0, None),
        ("Ada", "unknown", 2, 7, 2, 350.0),
        ("Cy", "opening", 1, 2, 1, 200.0),
    ],
    "batting_consistency": [
        ("Ada", 2, 5.0, 5.0, 8**0.5, 8**0.5 / 5),
        ("Cy", 1, 2.0, 2.0, None, None),
    ],
    "batting_match_trend": [
        ("Ada", "m1", 1, 3, 1, 300.0, None, 3.0),
        ("Ada", "m2", 2, 7, 2, 350.0, 4, 5.0),
        ("Cy", "m1", 1, 2, 1, 200.0, None, 2.0),
    ],
    "bowling_by_phase": [
        ("Bo", "opening", 2, 1, 7, 21.0),
        ("Bo", "unknown", 1, 0, 6, 36.0),
    ],
    "bowling_effectiveness": [
        ("Bo", 2, 4, 46, 46, 2.0, 11.5, 11.5, 6.0),
        ("Ada", 1, 0, 6, 0, 0.0, None, None, None),
    ],
    "bowling_match_trend": [
        ("Bo", "m1", 1, 2, 1, 7, None, 1.0, 21.0),
        ("Bo", "m2", 2, 1, 0, 6, -1, 0.5, 26.0),
    ],
    "competition_groups": [
        *[(team, "Ants", 3, 3) for team in ("Ants", "Bees", "Cats")],
        *[(team, "Dogs", 2, 1) for team in ("Dogs", "Eels")],
    ],
    "feed_schema_drift": [
        ("batting", "runs", "number", 2, at(0), at(1)),
        ("batting", "runs", "string", 1, at(1), at(1)),
    ],
    "feed_throughput": [
        ("batting", at(0), 3, 32, 3 / 3600, 2, at(1)),
        ("batting", at(60), 1, 0, 1 / 3600, 1, at(60)),
    ],
    "late_event_audit": [(NOON.date(), 5, 0, 1, 1, 2)],
    "player_comparison": [
        ("batting", "Ada", 10, 1, 0.0, 3.0),
        ("batting", "Cy", 10, 1, 0.0, 3.0),
        ("batting", " ADA", 1, 3, 1.0, -6.0),
        ("bowling", "Bo", 2, 1, 0.0, 0.0),
    ],
    "player_name_variants": [("Ada", 5, 2, "Ada"), (" ADA", 1, 2, "Ada")],
    "player_venue_splits": [
        ("Ada", "Oval", 1, 30, 20, 150.0, 80.0),
        ("Ada", "Park", 1, 10, 30, 100 / 3, 80.0),
        ("Cy", None, 1, 12, 0, 0.0, 0.0),
    ],
    "post_match_report": [
        ("m1", "Ants", "Bees", "Ants", 5, 1, "Ada", 3, "Bo", 1, 7),
        ("m2", "Bees", "Ants", "Ants", 7, 0, "Ada", 7, "Bo", 0, 6),
    ],
    "running_economy": [
        (1, "m1", "Bo", 1, 0, 5, 30.0),
        (2, "m1", "Bo", 2, 1, 7, 21.0),
        (3, "m2", "Bo", 1, 0, 6, 36.0),
    ],
    "running_strike_rate": [
        (1, "m1", "Ada", 4, 1, 400.0),
        (2, "m1", "Ada", 3, 1, 300.0),
        (3, "m2", "Ada", 6, 1, 600.0),
        (4, "m2", "Ada", 7, 2, 350.0),
        (5, "m1", "Cy", 2, 1, 200.0),
    ],
    "season_batting_trend": [
        ("Ada", 2018, 1, 30, 20, 150.0, None, 30.0),
        ("Ada", 2020, 1, 10, 30, 100 / 3, -20, 20.0),
        ("Cy", 2020, 1, 12, 0, 0.0, None, 12.0),
    ],
    "season_bowling_trend": [
        ("Bo", 2018, 1, 1, 17, 5.0, None, 1.0),
        ("Bo", 2020, 1, 3, 29, 7.25, 2, 2.0),
        ("Ada", 2020, 1, 0, 6, 0.0, None, 0.0),
    ],
    "season_leaders": [
        (2018, "batting", 1, "Ada", 30, 1),
        (2020, "batting", 1, "Cy", 12, 1),
        (2020, "batting", 2, "Ada", 10, 1),
        (2018, "bowling", 1, "Bo", 1, 1),
        (2020, "bowling", 1, "Bo", 3, 1),
        (2020, "bowling", 2, "Ada", 0, 1),
    ],
    "stream_batch_reconcile": [
        ("batting", date(2026, 4, 1), 3, 2, 2, 2 / 3, 1.0),
        ("bowling", date(2026, 4, 1), 2, 2, 1, 1.0, 0.5),
    ],
    "strike_rate_definitions": [
        ("Ada", 1000 / 3, 1000 / 3, 275.0, 325.0),
        ("Cy", 200.0, 200.0, 200.0, 200.0),
    ],
    "team_head_to_head": [
        ("Ants", "Bees", 2, 2, 0, 0, _MAY_DATES[1]),
        ("Bees", "Cats", 1, 0, 0, 1, _MAY_DATES[2]),
        ("Dogs", "Eels", 1, 0, 0, 1, _MAY_DATES[3]),
    ],
    "team_season_records": [
        ("Ants", 2020, 2, 2, 0, 0, 1.0, 2),
        ("Bees", 2020, 3, 0, 2, 1, 0.0, 0),
        *[(team, 2020, 1, 0, 0, 1, None, 0) for team in ("Cats", "Dogs", "Eels")],
    ],
    "team_selection": [
        ("Ants", 2018, "Ada", "batter", 1, 30, 0),
        ("Ants", 2018, "Bo", "bowler", 1, 0, 1),
        ("Ants", 2020, "Cy", "batter", 1, 12, 0),
        ("Ants", 2020, "Ada", "batter", 2, 10, 0),
        ("Ants", 2020, "Bo", "bowler", 1, 0, 3),
    ],
    "umpire_workload": [
        ("U", 3, 2, _MAY_DATES[0], _MAY_DATES[2], "V", 2),
        ("V", 2, 1, _MAY_DATES[0], _MAY_DATES[1], "U", 2),
        ("W", 1, 1, _MAY_DATES[2], _MAY_DATES[2], "U", 1),
        ("Z", 1, 1, _MAY_DATES[3], _MAY_DATES[3], None, 0),
    ],
    "venue_toss_effect": [("Oval", 2, 0, 2, 1, 0.5), ("Park", 2, 1, 0, 0, None)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source = tmp_path_factory.mktemp("worked")
    for table, rows in _INPUT_TABLES.items():
        add_rows(source, table, rows)
    outputs = run_concurrently(
        spark, lambda name: JOBS[name](spark, source).collect(), _EXPECTED_RESULTS
    )
    return dict(zip(_EXPECTED_RESULTS, outputs))


@pytest.mark.parametrize("name", _EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name], _EXPECTED_RESULTS[name])


def test_every_analysis_query_with_a_specification_has_an_example():
    jobs_with_spec = {
        n
        for n, job in JOBS.items()
        if ".analysis." in job.__module__ and specification(job)
    }
    assert jobs_with_spec == _EXPECTED_RESULTS.keys()
