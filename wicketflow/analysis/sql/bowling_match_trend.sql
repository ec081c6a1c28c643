-- Each bowler's figures from match to match.
WITH figures AS (
    SELECT bowler_name, match_id, min(event_time) AS first_ball, count(*) AS deliveries,
           coalesce(sum(wickets), 0)::BIGINT AS wickets,
           coalesce(sum(runs_conceded), 0)::BIGINT AS runs_conceded
    FROM bowling_events
    WHERE match_id IS NOT NULL AND bowler_name IS NOT NULL AND event_time IS NOT NULL
    GROUP BY bowler_name, match_id
)
SELECT bowler_name, match_id, row_number() OVER in_order AS match_no,
       deliveries, wickets, runs_conceded,
       wickets - lag(wickets) OVER in_order AS wickets_change,
       avg(wickets) OVER recent AS recent_mean_wickets,
       6 * sum(runs_conceded) OVER recent / sum(deliveries) OVER recent AS recent_economy
FROM figures
WINDOW in_order AS (PARTITION BY bowler_name ORDER BY first_ball, match_id),
       recent AS (PARTITION BY bowler_name ORDER BY first_ball, match_id ROWS 4 PRECEDING)
