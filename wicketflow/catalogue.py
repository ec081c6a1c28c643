"""Registry of the jobs that can be run by name."""

from collections.abc import Callable
from inspect import getdoc

from wicketflow.analysis import (
    benchmarks,
    commentary,
    feed_health,
    form,
    matches,
    players,
    seasons,
    teams,
)
from wicketflow.models import forecasts, profiles, ratings
from wicketflow.plans import (
    card_import,
    career_refresh,
    careers,
    database_transfer,
    end_to_end,
    feed,
    scouting,
    window_upkeep,
)
from wicketflow.streaming import events as live_events
from wicketflow.streaming import matches as live_matches
from wicketflow.streaming import milestones, spells
from wicketflow.streaming import players as live_players
from wicketflow.streaming import windows as live_windows

# Jobs that run to completion. Each takes a SparkSession and a source, and returns a DataFrame.
JOBS_BY_AREA = {
    "Catching up with the feed": (
        live_windows.stream_batting_windows,
        live_windows.stream_batting_guarded,
        live_windows.stream_bowling_windows,
        live_windows.stream_batting_sliding,
        live_windows.stream_bowling_sliding,
        live_windows.stream_match_windows,
        live_windows.stream_bowling_match_windows,
        live_matches.stream_match_summaries,
        live_matches.stream_match_state,
        live_matches.stream_scoreboard,
        live_players.stream_live_scorecard,
        live_players.stream_career_totals,
        live_events.stream_feed_landing,
        live_events.stream_dedup_batting,
        live_events.stream_delivery_pairs,
        milestones.stream_milestone_alerts,
        spells.stream_bowling_spells,
    ),
    "Careers and cards": (
        careers.batch_analysis_run,
        careers.career_batting,
        careers.career_bowling,
        careers.batting_half_hour_windows,
        career_refresh.career_incremental_refresh,
        careers.all_rounder_sql_view,
        card_import.card_import_run,
        card_import.import_batting_cards,
        card_import.import_bowling_cards,
        card_import.read_card_files,
        card_import.corrected_career_rates,
    ),
    "Scouting": (
        scouting.scout_report_run,
        scouting.player_roster,
        scouting.resolve_selections,
        scouting.batting_report_top10,
        scouting.bowling_report_top10,
        scouting.archive_top_run_scorers,
        scouting.batting_chart_table,
        scouting.bowling_chart_table,
        scouting.requested_report_charts,
        end_to_end.feed_to_scout_report,
    ),
    "Upkeep of the window tables": (
        window_upkeep.batting_windows_backfill,
        window_upkeep.bowling_windows_backfill,
        window_upkeep.batting_stats_compaction,
        window_upkeep.bowling_stats_compaction,
        window_upkeep.batting_sink_rejects,
        window_upkeep.bowling_sink_rejects,
        window_upkeep.stats_key_violations,
        window_upkeep.career_overcounts,
        end_to_end.shared_window_tables_run,
        database_transfer.database_stats_transfer,
    ),
    "The feed and its health": (
        feed.decode_event_messages,
        feed.decode_match_details,
        feed.encode_event_messages,
        feed.feed_quarantine,
        feed.clean_batting_events,
        feed_health.feed_schema_drift,
        feed_health.feed_throughput,
        feed_health.approx_feed_latency,
        feed_health.late_event_audit,
        feed_health.stream_batch_reconcile,
    ),
    "Players": (
        form.running_strike_rate,
        form.running_economy,
        form.batting_match_trend,
        form.bowling_match_trend,
        form.batting_consistency,
        form.batting_by_phase,
        form.bowling_by_phase,
        form.strike_rate_definitions,
        seasons.season_batting_trend,
        seasons.season_bowling_trend,
        seasons.bowling_effectiveness,
        seasons.season_leaders,
        seasons.player_venue_splits,
        players.player_comparison,
        players.batter_bowler_matchups,
        players.player_name_variants,
        benchmarks.approx_active_players,
        benchmarks.approx_strike_rate_percentiles,
    ),
    "Matches and teams": (
        matches.post_match_report,
        commentary.match_commentary,
        seasons.team_selection,
        teams.team_season_records,
        teams.team_head_to_head,
        teams.venue_toss_effect,
        teams.umpire_workload,
        teams.competition_groups,
    ),
    "Models": (
        ratings.team_strength_ratings,
        ratings.opponent_adjusted_ratings,
        profiles.similar_batters,
        profiles.batter_style_clusters,
        forecasts.innings_total_forecast,
        forecasts.chase_win_probability,
        forecasts.next_season_runs_forecast,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}

# Long-running streaming queries. Each takes a LiveJob and returns the query or queries it started.
LIVE_QUERIES = {
    start.__name__.removeprefix("start_"): start
    for start in (
        live_windows.start_batting_windows,
        live_windows.start_guarded_batting_windows,
        live_windows.start_bowling_windows,
        live_windows.start_bowling_change_log,
        live_windows.start_sliding_batting_windows,
        live_windows.start_sliding_bowling_windows,
        live_windows.start_match_windows,
        live_windows.start_bowling_match_windows,
        live_matches.start_match_summaries,
        live_matches.start_match_state,
        live_matches.start_scoreboard,
        live_players.start_live_scorecard,
        live_players.start_career_totals,
        live_events.start_feed_landing,
        live_events.start_batting_deduplication,
        live_events.start_delivery_pairs,
        milestones.start_milestone_alerts,
        spells.start_bowling_spells,
    )
}


def get_job_description(job: Callable) -> str:
    """Return the first line of a job's docstring, without double backticks."""
    return getdoc(job).splitlines()[0].replace("``", "")
