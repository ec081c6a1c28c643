-- The ten highest career wicket takers.
SELECT row_number() OVER (ORDER BY career_wickets DESC NULLS FIRST, bowler_name)::INTEGER AS place,
       bowler_name AS bowler, career_wickets AS wickets, avg_economy AS economy_rate,
       best_bowling_figures AS best_figures, spells_bowled AS spells,
       total_runs_conceded AS runs_conceded, career_wickets / spells_bowled AS wicket_efficiency
FROM bowling_careers
QUALIFY place <= 10
