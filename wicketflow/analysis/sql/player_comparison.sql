-- Each player's place among all others of the discipline.
WITH totals AS (
    SELECT 'batting' AS discipline, player_name, sum(total_runs)::BIGINT AS total
    FROM batting_stats
    GROUP BY player_name
    UNION ALL
    SELECT 'bowling', bowler_name, sum(total_wickets)::BIGINT FROM bowling_stats GROUP BY bowler_name
)
SELECT *, rank() OVER ranking AS place, percent_rank() OVER ranking AS relative_place,
       total - avg(total) OVER (PARTITION BY discipline) AS above_mean
FROM totals
WHERE player_name IS NOT NULL AND total IS NOT NULL
WINDOW ranking AS (PARTITION BY discipline ORDER BY total DESC)
