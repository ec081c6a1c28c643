-- The 15-minute batting windows of the feed, with all values as sent.
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, player_name,
       sum(runs)::BIGINT AS total_runs,
       sum(balls)::BIGINT AS balls_faced,
       100 * sum(runs) / nullif(sum(balls), 0) AS strike_rate
FROM feed_events
WHERE topic = 'batting' AND event_time IS NOT NULL
GROUP BY window_start, player_name
