-- The 15-minute batting windows that start every 5 minutes.
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(minutes_back) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, player_name,
       sum(runs)::BIGINT AS total_runs,
       sum(balls)::BIGINT AS balls_faced,
       100 * sum(runs) / nullif(sum(balls), 0) AS strike_rate
FROM (SELECT *, unnest([0, 5, 10]) AS minutes_back FROM batting_events)
WHERE event_time IS NOT NULL
GROUP BY window_start, player_name
