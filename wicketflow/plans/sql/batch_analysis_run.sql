-- The rows and the total of each analysis table.
SELECT 'batch_batting_analysis' AS table_name, count(*) AS row_count,
       coalesce(sum(career_runs), 0)::BIGINT AS total
FROM batting_careers
UNION ALL
SELECT 'batch_bowling_analysis', count(*), coalesce(sum(career_wickets), 0)::BIGINT
FROM bowling_careers
UNION ALL
SELECT 'windowed_batting_analysis', count(*), coalesce(sum(runs), 0)::BIGINT
FROM (SELECT sum(total_runs) AS runs
      FROM batting_stats
      GROUP BY player_name, time_bucket(INTERVAL 30 MINUTE, window_start))
