-- Careers as one pass over all windows gives them, with the loads that each appears in.
WITH loads AS (
    SELECT player_name AS name,
           CASE WHEN max(window_start) < '2022-01-01' THEN 'unchanged'
                WHEN min(window_start) < '2022-01-01' THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM batting_stats
    GROUP BY player_name
)
SELECT * EXCLUDE (name) FROM batting_careers JOIN loads ON player_name IS NOT DISTINCT FROM name
