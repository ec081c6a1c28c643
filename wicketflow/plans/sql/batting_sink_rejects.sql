-- The feed's batting windows that break a limit of the window table.
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, player_name,
       sum(runs)::BIGINT AS total_runs,
       sum(balls)::BIGINT AS balls_faced,
       CASE WHEN player_name IS NULL THEN 'null_name'
            WHEN length(player_name) > 100 THEN 'long_name'
            WHEN greatest(sum(runs), sum(balls)) > 2147483647
              OR least(sum(runs), sum(balls)) < -2147483648 THEN 'integer_range'
            WHEN sum(balls) <> 0 AND 20000 * abs(sum(runs)) >= 19999999999 * abs(sum(balls))
            THEN 'rate_range' END AS violation
FROM feed_events
WHERE topic = 'batting' AND event_time IS NOT NULL
GROUP BY window_start, player_name
HAVING violation IS NOT NULL
