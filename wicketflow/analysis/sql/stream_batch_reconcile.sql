-- Per month, how many windows a live job has, and how many of them equal a full recomputation.
WITH balls AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start
    FROM (SELECT 'batting' AS discipline, player_name AS name, runs AS score, balls AS effort,
                 event_time, received_at
          FROM batting_events
          UNION ALL
          SELECT 'bowling', bowler_name, wickets, runs_conceded, event_time, received_at
          FROM bowling_events)
    WHERE event_time IS NOT NULL
),
batch AS (
    SELECT discipline, window_start, name, sum(score) AS score, sum(effort) AS effort
    FROM balls
    GROUP BY ALL
),
live AS (
    SELECT discipline, window_start, name, sum(score) AS score, sum(effort) AS effort
    FROM balls
    WHERE received_at < window_start + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT discipline, date_trunc('month', window_start)::DATE AS month_start,
       count(*) FILTER (side = 'batch') AS batch_windows,
       count(*) FILTER (side = 'live') AS live_windows,
       count(*) FILTER (side = 'both') AS equal_windows,
       live_windows / batch_windows AS completeness,
       equal_windows / nullif(live_windows, 0) AS accuracy
FROM (SELECT *, 'batch' AS side FROM batch
      UNION ALL
      SELECT *, 'live' FROM live
      UNION ALL
      SELECT *, 'both' FROM (SELECT * FROM batch INTERSECT SELECT * FROM live))
GROUP BY discipline, month_start
