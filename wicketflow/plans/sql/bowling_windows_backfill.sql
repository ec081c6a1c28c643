-- The stored bowling windows after those of the archive have replaced them.
WITH recomputed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
           window_start + INTERVAL 15 MINUTE AS window_end, bowler_name,
           sum(wickets)::BIGINT AS total_wickets,
           sum(runs_conceded)::BIGINT AS total_runs_conceded,
           try_cast(total_runs_conceded * 0.4 AS DECIMAL(10, 2)) AS economy_rate
    FROM bowling_events
    WHERE event_time IS NOT NULL
    GROUP BY window_start, bowler_name
)
SELECT new.*, if(old.window_start IS NULL, 'inserted', 'updated') AS origin
FROM recomputed AS new
LEFT JOIN (SELECT DISTINCT window_start, window_end, bowler_name FROM bowling_stats) AS old
       ON old.window_start = new.window_start AND old.window_end = new.window_end
      AND old.bowler_name IS NOT DISTINCT FROM new.bowler_name
UNION ALL
SELECT window_start, window_end, bowler_name, total_wickets, total_runs_conceded, economy_rate, 'kept'
FROM bowling_stats AS old
ANTI JOIN recomputed AS new
       ON old.window_start = new.window_start AND old.window_end = new.window_end
      AND old.bowler_name IS NOT DISTINCT FROM new.bowler_name
