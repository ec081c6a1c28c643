-- Each batter's runs from match to match.
WITH innings AS (
    SELECT player_name, match_id, min(event_time) AS first_ball,
           coalesce(sum(runs), 0)::BIGINT AS runs, coalesce(sum(balls), 0)::BIGINT AS balls
    FROM batting_events
    WHERE match_id IS NOT NULL AND player_name IS NOT NULL AND event_time IS NOT NULL
    GROUP BY player_name, match_id
)
SELECT player_name, match_id, row_number() OVER in_order AS match_no, runs, balls,
       100 * runs / nullif(balls, 0) AS strike_rate,
       runs - lag(runs) OVER in_order AS runs_change,
       avg(runs) OVER (in_order ROWS 4 PRECEDING) AS recent_mean_runs
FROM innings
WINDOW in_order AS (PARTITION BY player_name ORDER BY first_ball, match_id)
