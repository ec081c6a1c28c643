-- Each batter's strike rate under four definitions.
WITH overall AS (
    SELECT player_name,
           100 * sum(runs) / nullif(sum(balls), 0) AS basic_rate,
           if(sum(balls) > 0, coalesce(basic_rate, 0), 0) AS card_rate,
           100 * sum(greatest(runs, 0)) FILTER (runs IS NOT NULL AND balls IS NOT NULL)
               / sum(greatest(balls, 1)) FILTER (runs IS NOT NULL AND balls IS NOT NULL) AS guarded_rate
    FROM batting_events
    WHERE player_name IS NOT NULL
    GROUP BY player_name
),
by_window AS (
    SELECT player_name, avg(rate) AS window_mean_rate
    FROM (SELECT player_name, 100 * sum(runs) / nullif(sum(balls), 0) AS rate
          FROM batting_events
          WHERE event_time IS NOT NULL
          GROUP BY player_name, time_bucket(INTERVAL 15 MINUTE, event_time))
    GROUP BY player_name
)
SELECT * FROM overall LEFT JOIN by_window USING (player_name)
