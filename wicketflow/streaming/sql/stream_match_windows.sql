-- The 15-minute batting windows of each match.
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, match_id, player_name,
       sum(runs)::BIGINT AS total_runs,
       sum(balls)::BIGINT AS balls_faced,
       100 * sum(runs) / nullif(sum(balls), 0) AS strike_rate
FROM batting_events
WHERE event_time IS NOT NULL
GROUP BY window_start, match_id, player_name
