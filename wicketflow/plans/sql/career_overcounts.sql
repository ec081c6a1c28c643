-- The careers with outdated versions of windows, and their totals with and without those.
WITH stored AS (
    SELECT 'batting' AS discipline, window_start, window_end, player_name, batch_id,
           total_runs AS score, balls_faced AS effort, strike_rate AS rate
    FROM batting_stats
    UNION ALL
    SELECT 'bowling', window_start, window_end, bowler_name, batch_id,
           total_wickets, total_runs_conceded, economy_rate
    FROM bowling_stats
),
aged AS (
    SELECT *, row_number() OVER (PARTITION BY discipline, window_start, window_end, player_name
                                 ORDER BY batch_id DESC, effort DESC, score DESC, rate DESC) AS age
    FROM stored
)
SELECT discipline, player_name,
       count(*) FILTER (age > 1) AS outdated_rows,
       coalesce(sum(score), 0)::BIGINT AS stored_total,
       coalesce(sum(score) FILTER (age = 1), 0)::BIGINT AS compacted_total
FROM aged
GROUP BY discipline, player_name
HAVING outdated_rows > 0
