-- The keys of both window tables that break a rule.
WITH keyed AS (
    SELECT 'batting_stats' AS table_name, window_start, window_end, player_name, count(*) AS row_count
    FROM batting_stats
    GROUP BY ALL
    UNION ALL
    SELECT 'bowling_stats', window_start, window_end, bowler_name, count(*)
    FROM bowling_stats
    GROUP BY ALL
)
SELECT table_name, window_start, window_end, player_name, violation, row_count
FROM (SELECT *, 'null_name' AS violation FROM keyed WHERE player_name IS NULL
      UNION ALL
      SELECT *, 'long_name' FROM keyed WHERE length(player_name) > 100
      UNION ALL
      SELECT *, 'repeated_key' FROM keyed WHERE row_count > 1)
