-- The 15-minute batting windows of the archive. The rate is rounded in whole numbers, halves away
-- from zero.
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, player_name,
       runs::BIGINT AS total_runs, balls::BIGINT AS balls_faced,
       try_cast(sign(runs) * sign(balls) * ((20000 * abs(runs) + abs(balls))
                // nullif(2 * abs(balls), 0))::DECIMAL(30, 0) * 0.01 AS DECIMAL(10, 2)) AS strike_rate
FROM (SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, player_name,
             sum(runs) AS runs, sum(balls) AS balls
      FROM batting_events
      WHERE event_time IS NOT NULL
      GROUP BY ALL)
