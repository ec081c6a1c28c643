-- One career per bowler of the stored bowling windows.
SELECT bowler_name,
       sum(total_wickets)::BIGINT AS career_wickets,
       (100 * sum(economy_rate))::DOUBLE / (100 * count(economy_rate)) AS avg_economy,
       sum(total_runs_conceded)::BIGINT AS total_runs_conceded,
       max(total_wickets) AS best_bowling_figures,
       min(economy_rate) AS best_economy,
       count(*) AS spells_bowled
FROM bowling_stats
GROUP BY bowler_name
