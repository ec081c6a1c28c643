-- The batting careers after those from the cards have replaced the stored ones.
WITH carded AS (
    SELECT player_name,
           coalesce(sum(runs), 0)::BIGINT AS career_runs,
           coalesce(sum(balls_faced), 0)::BIGINT AS total_balls_faced,
           CASE WHEN total_balls_faced > 0 THEN 100 * career_runs / total_balls_faced
                ELSE 0 END AS avg_strike_rate,
           max(runs) AS highest_score,
           count(*) AS innings_count
    FROM batting_cards
    WHERE player_name <> ''
    GROUP BY player_name
)
SELECT * FROM batting_careers ANTI JOIN carded USING (player_name)
UNION ALL BY NAME
SELECT carded.*, lowest_strike_rate FROM carded LEFT JOIN batting_careers USING (player_name)
