-- Runs of deliveries without a pause of more than ten minutes.
WITH balls AS (
    SELECT *, event_time - lag(event_time) OVER (
                  PARTITION BY match_id, bowler_name ORDER BY event_time) AS pause
    FROM bowling_events
    WHERE match_id IS NOT NULL AND bowler_name IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE) OVER (
                  PARTITION BY match_id, bowler_name ORDER BY event_time) AS spell
    FROM balls
)
SELECT match_id, bowler_name, min(event_time) AS first_ball, max(event_time) AS last_ball,
       count(*) AS deliveries,
       coalesce(sum(wickets), 0)::BIGINT AS wickets,
       coalesce(sum(runs_conceded), 0)::BIGINT AS runs_conceded,
       6 * coalesce(sum(runs_conceded), 0) / count(*) AS economy_rate
FROM numbered
GROUP BY match_id, bowler_name, spell
