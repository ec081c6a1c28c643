-- The teams, totals, top scorer and best bowler of every archived match.
WITH totals AS (
    SELECT match_id, coalesce(sum(runs), 0)::BIGINT AS total_runs,
           coalesce(sum(wickets), 0)::BIGINT AS total_wickets
    FROM (SELECT * FROM batting_events UNION ALL BY NAME SELECT * FROM bowling_events)
    WHERE match_id IS NOT NULL
    GROUP BY match_id
),
batters AS (
    SELECT match_id, player_name AS top_scorer, coalesce(sum(runs), 0)::BIGINT AS top_score
    FROM batting_events
    WHERE player_name IS NOT NULL
    GROUP BY match_id, player_name
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY top_score DESC, player_name) = 1
),
bowlers AS (
    SELECT match_id, bowler_name AS best_bowler,
           coalesce(sum(wickets), 0)::BIGINT AS best_wickets,
           coalesce(sum(runs_conceded), 0)::BIGINT AS best_conceded
    FROM bowling_events
    WHERE bowler_name IS NOT NULL
    GROUP BY match_id, bowler_name
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY best_wickets DESC, best_conceded, bowler_name) = 1
)
SELECT match_id, team1, team2, match_winner, total_runs, total_wickets,
       top_scorer, top_score, best_bowler, best_wickets, best_conceded
FROM totals
LEFT JOIN current_matches USING (match_id)
LEFT JOIN batters USING (match_id)
LEFT JOIN bowlers USING (match_id)
