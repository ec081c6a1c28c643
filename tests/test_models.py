"""Test ratings and neighbours against brute-force results, and forecasts on held-out matches."""

import logging
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.comparison import assert_same_rows, fetch
from tests.tables import add_rows
from wicketflow.models.forecasts import (
    chase_win_probability,
    innings_total_forecast,
    next_season_runs_forecast,
)
from wicketflow.models.profiles import batter_style_clusters, similar_batters
from wicketflow.models.ratings import opponent_adjusted_ratings, team_strength_ratings
from wicketflow.runtime import run_concurrently

_PROFILES_SQL = """
    SELECT player_name, avg((runs = 0)::INT), avg((runs = 4)::INT), avg((runs = 6)::INT)
    FROM batting_events
    WHERE player_name IS NOT NULL AND runs IS NOT NULL
    GROUP BY player_name
    HAVING count(*) >= 30
"""
_SNAPSHOTS_SQL = """
    WITH marked AS (
        SELECT *, overs_completed < lag(overs_completed) OVER in_order AS falls
        FROM match_stats
        WHERE match_id IS NOT NULL AND event_time IS NOT NULL
          AND total_score IS NOT NULL AND overs_completed IS NOT NULL
        WINDOW in_order AS (PARTITION BY match_id ORDER BY event_time, event_id)
    ),
    numbered AS (
        SELECT *, 1 + count(*) FILTER (falls) OVER in_order AS innings
        FROM marked
        WINDOW in_order AS (PARTITION BY match_id ORDER BY event_time, event_id)
    )
    SELECT event_id, match_id, innings,
           min(event_time) OVER one_match < '2025-01-01' AS is_training,
           arg_max(total_score, (event_time, event_id)) FILTER (innings = 1) OVER one_match AS set,
           arg_max(total_score, (event_time, event_id)) FILTER (innings = 2) OVER one_match AS reply
    FROM numbered
    WINDOW one_match AS (PARTITION BY match_id)
"""
_CARDS_SQL = """
    SELECT *, season = max(season) OVER () AS held_out
    FROM batting_cards
    WHERE season IS NOT NULL AND runs IS NOT NULL AND player_name <> ''
"""


def _fetch_snapshots(runs, columns: str, condition: str) -> list[tuple]:
    return fetch(
        f"SELECT {columns} FROM ({_SNAPSHOTS_SQL}) WHERE {condition}", runs.folder
    )


def test_team_strengths_match_reference_implementation(runs):
    query = "SELECT team, opponent, is_win FROM team_results WHERE is_win IS NOT NULL"
    results = fetch(query, runs.folder)
    played = Counter(team for team, _, _ in results)
    won = Counter(team for team, _, is_win in results if is_win)
    strength = dict.fromkeys(played, 1.0)
    for _ in range(20):
        divisor = {team: 2 / (rating + 1) for team, rating in strength.items()}
        for team, opponent, _ in results:
            divisor[team] += 1 / (strength[team] + strength[opponent])
        strength = {team: (won[team] + 1) / divisor[team] for team in played}

    expected = [(team, played[team], won[team], strength[team]) for team in played]
    assert_same_rows(runs.rows(team_strength_ratings), expected)


def test_adjusted_ratings_match_reference_implementation(runs):
    paired = fetch(
        "SELECT player_name, bowler_name, runs FROM paired_balls", runs.folder
    )
    balls = [ball for ball in paired if None not in ball]
    mean = sum(ball[2] for ball in balls) / max(len(balls), 1)
    counts = [Counter(ball[side] for ball in balls) for side in (0, 1)]
    effects = [dict.fromkeys(names, 0.0) for names in counts]
    for side, other in [(0, 1), (1, 0)] * 10:
        residuals = defaultdict(float)
        for ball in balls:
            residuals[ball[side]] += ball[2] - mean - effects[other][ball[other]]
        effects[side] = {
            name: residuals[name] / (n + 30) for name, n in counts[side].items()
        }

    expected = [
        (discipline, name, deliveries, 100 * (mean + effects[side][name]))
        for side, discipline in enumerate(("batting", "bowling"))
        for name, deliveries in counts[side].items()
    ]
    assert_same_rows(runs.rows(opponent_adjusted_ratings), expected)


def test_similar_batters_are_exact_nearest_neighbours(runs):
    profiles = {name: features for name, *features in fetch(_PROFILES_SQL, runs.folder)}
    expected = []
    for name, point in profiles.items():
        distances = sorted(
            math.dist(point, profiles[other]) for other in profiles if other != name
        )
        expected += [
            (name, rank, distance)
            for rank, distance in enumerate(distances[:5], start=1)
        ]

    rows = runs.rows(similar_batters)
    assert_same_rows(
        [(row.player_name, row.neighbour_no, row.distance) for row in rows], expected
    )
    assert len({(row.player_name, row.similar_player) for row in rows}) == len(rows)
    for name, _, other, distance in rows:
        assert other != name
        assert distance == pytest.approx(math.dist(profiles[name], profiles[other]))


def test_every_qualifying_batter_is_assigned_a_style_cluster(runs):
    rows = runs.rows(batter_style_clusters)
    assert_same_rows([row[:4] for row in rows], fetch(_PROFILES_SQL, runs.folder))
    assert {row.style for row in rows} <= {0, 1, 2, 3}


def test_style_clusters_are_compact_and_ordered_by_aggression(league):
    rows = league.rows(batter_style_clusters)
    features = np.array([row[1:4] for row in rows])
    styles = np.array([row.style for row in rows])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([points[styles == style].mean(axis=0) for style in range(4)])
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)

    assert (nearest == styles).mean() >= 0.98
    assert ((points - centroids[styles]) ** 2).sum() <= 0.55 * (points**2).sum()
    assert (np.diff(centroids @ [-1, 1, 1]) > 0).all()


def test_clustering_recovers_synthetic_styles(spark, tmp_path):
    # Synthetic (dots, fours, sixes) per 100 balls, ordered from most defensive to most aggressive.
    styles = [(70, 2, 0), (30, 5, 1), (30, 30, 2), (20, 15, 30)]
    balls = [
        {"player_name": None, "runs": 6},
        {"player_name": "few balls", "runs": 6},
    ] * 29
    for style, (dots, fours, sixes) in enumerate(styles):
        for extra_dots in range(5):
            scores = [0] * (dots + extra_dots) + [4] * fours + [6] * sixes
            scores += [1] * (100 - len(scores)) + [None]
            balls += [
                {"player_name": f"{style}-{extra_dots}", "runs": runs}
                for runs in scores
            ]
    add_rows(tmp_path, "batting_events", balls)

    clusters_df = batter_style_clusters(spark, tmp_path).select("player_name", "style")
    assert_same_rows(
        clusters_df, [(f"{style}-{n}", style) for style in range(4) for n in range(5)]
    )


def test_total_forecast_covers_every_held_out_first_innings(runs):
    rows = runs.rows(innings_total_forecast)
    expected = _fetch_snapshots(
        runs, "event_id, match_id, set", "innings = 1 AND NOT is_training"
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(math.isfinite(row.predicted_total) for row in rows)


def test_total_forecast_beats_mean_baseline(league):
    [(baseline,)] = _fetch_snapshots(league, "avg(set)", "innings = 1 AND is_training")
    actual, predicted = np.array(
        [row[2:] for row in league.rows(innings_total_forecast)]
    ).T
    assert np.abs(predicted - actual).mean() < 0.7 * np.abs(baseline - actual).mean()


def test_win_probability_covers_every_held_out_chase(runs):
    rows = runs.rows(chase_win_probability)
    columns = "event_id, match_id, set, reply > set"
    expected = _fetch_snapshots(runs, columns, "innings = 2 AND NOT is_training")
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.win_probability <= 1 for row in rows)


def test_win_probability_beats_win_rate_baseline(league):
    [(baseline,)] = _fetch_snapshots(
        league, "avg((reply > set)::INT)", "innings = 2 AND is_training"
    )
    actual, predicted = np.array(
        [row[3:] for row in league.rows(chase_win_probability)]
    ).T
    assert ((predicted - actual) ** 2).mean() < 0.7 * ((baseline - actual) ** 2).mean()


def test_runs_forecast_covers_every_returning_batter(runs):
    query = f"""
        SELECT player_name, count(*) FILTER (NOT held_out) AS past,
               avg(runs) FILTER (held_out) AS now
        FROM ({_CARDS_SQL})
        GROUP BY player_name
        HAVING past > 0 AND now IS NOT NULL
    """
    rows = runs.rows(next_season_runs_forecast)
    assert_same_rows([row[:3] for row in rows], fetch(query, runs.folder))
    assert all(math.isfinite(row.predicted_mean_runs) for row in rows)


def test_runs_forecast_beats_last_season_and_overall_mean_baselines(league):
    from_clause = f"FROM ({_CARDS_SQL}) WHERE NOT held_out"
    [(overall_mean,)] = fetch(f"SELECT avg(runs) {from_clause}", league.folder)
    query = f"SELECT player_name, avg(runs) {from_clause} GROUP BY player_name, season ORDER BY season"
    last_season_means = dict(fetch(query, league.folder))

    rows = league.rows(next_season_runs_forecast)
    actual = [row.actual_mean_runs for row in rows]
    error = math.dist(actual, [row.predicted_mean_runs for row in rows])
    assert error < math.dist(
        actual, [last_season_means[row.player_name] for row in rows]
    )
    assert error < math.dist(actual, [overall_mean] * len(rows))


def _make_innings(
    match: int, year: int, innings: int, runs_per_over: int, overs: int = 20
) -> list[dict]:
    return [
        {
            "event_id": match * 1000 + innings * 100 + over,
            "match_id": f"m{match}",
            "event_time": datetime(year, 5, 1)
            + timedelta(hours=2 * innings, minutes=4 * over),
            "overs_completed": over,
            "total_score": over * runs_per_over,
        }
        for over in range(1, overs + 1)
    ]


@pytest.mark.parametrize("forecast", [innings_total_forecast, chase_win_probability])
def test_future_snapshots_do_not_leak_into_forecast(spark, tmp_path, forecast):
    training = [
        snapshot
        for match, run_rates in enumerate([(6, 8), (9, 7), (7, 6), (8, 9)])
        for innings, rate in enumerate(run_rates, start=1)
        for snapshot in _make_innings(match, 2024, innings, rate)
    ]
    held_out = _make_innings(9, 2025, 1, 7) + _make_innings(9, 2025, 2, 8)
    cutoff = 10 if forecast is innings_total_forecast else 30
    add_rows(tmp_path / "whole", "match_stats", training + held_out)
    add_rows(tmp_path / "so_far", "match_stats", training + held_out[:cutoff])

    def run_forecast(name: str) -> dict[int, float]:
        return {
            row.event_id: row[-1] for row in forecast(spark, tmp_path / name).collect()
        }

    full, truncated = run_concurrently(spark, run_forecast, ["whole", "so_far"])
    assert len(truncated) == 10
    assert truncated == pytest.approx(
        {event_id: full[event_id] for event_id in truncated}
    )


def test_constant_run_rate_forecast_is_accurate_and_logs_mae(spark, tmp_path, caplog):
    training = [
        snapshot
        for rate in range(5, 11)
        for snapshot in _make_innings(rate, 2024, 1, rate)
    ]
    incomplete = {
        "match_id": "m20",
        "event_time": datetime(2025, 5, 1),
        "total_score": 999,
    }
    add_rows(
        tmp_path, "match_stats", [*training, *_make_innings(20, 2025, 1, 9), incomplete]
    )

    with caplog.at_level(logging.INFO, "wicketflow"):
        forecasts = (
            innings_total_forecast(spark, tmp_path).orderBy("event_id").collect()
        )
    [(_, metrics)] = [
        entry.args for entry in caplog.records if entry.threadName == "MainThread"
    ]
    mae = np.mean([abs(row.predicted_total - 180) for row in forecasts])
    assert list(metrics.values()) == pytest.approx([mae, 30])
    assert [row.predicted_total for row in forecasts[4:]] == pytest.approx(
        [180] * 16, rel=0.05
    )


def test_forecast_is_null_without_training_data(spark, tmp_path):
    add_rows(tmp_path, "match_stats", _make_innings(1, 2025, 1, 7, overs=2))
    expected = [(1101, "m1", 14, None), (1102, "m1", 14, None)]
    assert_same_rows(innings_total_forecast(spark, tmp_path), expected)


def test_held_out_runs_do_not_leak_into_season_forecast(spark, tmp_path):
    def run_forecast(held_out_runs: int) -> list:
        scores = {
            2018: {"A": [5, 9], "B": [40, 50]},
            2019: {"A": [held_out_runs], "B": [1]},
        }
        cards = [
            {"season": season, "player_name": name, "runs": runs}
            for season, players in scores.items()
            for name, innings in players.items()
            for runs in innings
        ]
        add_rows(tmp_path / str(held_out_runs), "batting_cards", cards)
        result_df = next_season_runs_forecast(spark, tmp_path / str(held_out_runs))
        return result_df.select("player_name", "predicted_mean_runs").collect()

    assert_same_rows(*run_concurrently(spark, run_forecast, [0, 300]))
