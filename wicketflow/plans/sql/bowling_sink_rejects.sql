-- The feed's bowling windows that break a limit of the window table.
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end, bowler_name,
       sum(wickets)::BIGINT AS total_wickets,
       sum(runs_conceded)::BIGINT AS total_runs_conceded,
       CASE WHEN bowler_name IS NULL THEN 'null_name'
            WHEN length(bowler_name) > 100 THEN 'long_name'
            WHEN greatest(sum(wickets), sum(runs_conceded)) > 2147483647
              OR least(sum(wickets), sum(runs_conceded)) < -2147483648 THEN 'integer_range'
            WHEN abs(sum(runs_conceded)) >= 250000000 THEN 'rate_range' END AS violation
FROM feed_events
WHERE topic = 'bowling' AND event_time IS NOT NULL
GROUP BY window_start, bowler_name
HAVING violation IS NOT NULL
