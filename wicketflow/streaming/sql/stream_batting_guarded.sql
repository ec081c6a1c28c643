-- The 15-minute windows of the complete and repaired batting messages. The rate is rounded half up
-- in whole numbers.
WITH repaired AS (
    SELECT event_time, player_name, greatest(runs, 0) AS runs,
           greatest(coalesce(balls, balls_faced), 1) AS balls
    FROM feed_events
    WHERE topic = 'batting' AND event_time IS NOT NULL AND player_name IS NOT NULL
      AND runs IS NOT NULL AND coalesce(balls, balls_faced) IS NOT NULL
)
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, player_name,
       sum(runs)::BIGINT AS total_runs,
       sum(balls)::BIGINT AS balls_faced,
       try_cast(((20000 * sum(runs) + sum(balls)) // (2 * sum(balls)))::DECIMAL(30, 0) * 0.01
                AS DECIMAL(10, 2)) AS strike_rate
FROM repaired
GROUP BY window_start, player_name
