-- The 15-minute bowling windows of the feed, with all values as sent.
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, bowler_name,
       sum(wickets)::BIGINT AS total_wickets,
       sum(runs_conceded)::BIGINT AS total_runs_conceded,
       sum(runs_conceded) / 2.5::DOUBLE AS economy_rate
FROM feed_events
WHERE topic = 'bowling' AND event_time IS NOT NULL
GROUP BY window_start, bowler_name
