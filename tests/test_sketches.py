"""Test approximate aggregates against exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import fetch
from wicketflow.analysis.benchmarks import (
    PERCENTILES,
    approx_active_players,
    approx_strike_rate_percentiles,
)
from wicketflow.analysis.feed_health import approx_feed_latency

_TIMED_EVENTS_SQL = """
    (SELECT 'batting' AS discipline, player_name AS name, match_id, event_time, received_at
     FROM batting_events
     UNION ALL
     SELECT 'bowling', bowler_name, match_id, event_time, received_at FROM bowling_events)
    WHERE event_time IS NOT NULL
"""


def _assert_is_quantile(value: object, quantile: float, sorted_values: list) -> None:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank, "the value does not occur"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_active_player_and_match_estimates_are_within_tolerance(runs):
    periods = {
        grain: f"date_trunc('{grain}', event_time)"
        for grain in ("day", "month", "year")
    }
    exact_counts = {
        (grain, start): counts
        for grain, period in {**periods, "all": "NULL"}.items()
        for start, *counts in fetch(
            f"SELECT {period}::DATE, count(*), count(DISTINCT name), count(DISTINCT match_id)"
            f" FROM {_TIMED_EVENTS_SQL} GROUP BY 1",
            runs.folder,
        )
    }
    rows = runs.rows(approx_active_players)
    assert len(rows) == len(exact_counts)
    for grain, start, event_count, *estimates in rows:
        assert event_count == exact_counts[grain, start][0]
        assert estimates == pytest.approx(exact_counts[grain, start][1:], rel=0.03)


def test_latency_quantiles_are_within_rank_tolerance(runs):
    query = f"""
        SELECT discipline, date_trunc('month', received_at)::DATE,
               list_sort(list((epoch_us(received_at) - epoch_us(event_time)) / 1000))
        FROM {_TIMED_EVENTS_SQL}
        GROUP BY ALL
    """
    monthly_latencies = {
        (discipline, month): values
        for discipline, month, values in fetch(query, runs.folder)
    }
    rows = runs.rows(approx_feed_latency)
    assert len(rows) == len(monthly_latencies)
    for row in rows:
        latencies = monthly_latencies[row.discipline, row.month_start]
        assert (row.event_count, row.max_ms) == (len(latencies), latencies[-1])
        assert row.mean_ms == pytest.approx(sum(latencies) / len(latencies))
        _assert_is_quantile(row.p50_ms, 0.5, latencies)
        _assert_is_quantile(row.p95_ms, 0.95, latencies)


def test_strike_rate_percentiles_are_within_rank_tolerance(runs):
    query = """
        SELECT year(window_start), list_sort(list(strike_rate))
        FROM batting_stats
        WHERE strike_rate IS NOT NULL
        GROUP BY ALL
    """
    rates_by_season = dict(fetch(query, runs.folder))
    rows = runs.rows(approx_strike_rate_percentiles)
    assert sorted(row[:2] for row in rows) == [
        (s, p) for s in sorted(rates_by_season) for p in PERCENTILES
    ]
    for row in rows:
        assert row.window_count == len(rates_by_season[row.season])
        _assert_is_quantile(row.strike_rate, row.pct / 100, rates_by_season[row.season])
