-- The 15-minute bowling windows that start every 5 minutes.
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(minutes_back) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, bowler_name,
       sum(wickets)::BIGINT AS total_wickets,
       sum(runs_conceded)::BIGINT AS total_runs_conceded,
       sum(runs_conceded) / 2.5::DOUBLE AS economy_rate
FROM (SELECT *, unnest([0, 5, 10]) AS minutes_back FROM bowling_events)
WHERE event_time IS NOT NULL
GROUP BY window_start, bowler_name
