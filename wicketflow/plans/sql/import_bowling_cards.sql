-- The bowling careers after those from the cards have replaced the stored ones.
WITH carded AS (
    SELECT bowler_name,
           coalesce(sum(wickets), 0)::BIGINT AS career_wickets,
           coalesce(sum(conceded), 0)::BIGINT AS total_runs_conceded,
           CASE WHEN sum(overs) > 0 THEN total_runs_conceded / sum(overs)::DOUBLE
                ELSE 0 END AS avg_economy,
           max(wickets) AS best_bowling_figures,
           count(*) AS spells_bowled
    FROM bowling_cards
    WHERE bowler_name <> ''
    GROUP BY bowler_name
)
SELECT * FROM bowling_careers ANTI JOIN carded USING (bowler_name)
UNION ALL BY NAME
SELECT carded.*, best_economy FROM carded LEFT JOIN bowling_careers USING (bowler_name)
