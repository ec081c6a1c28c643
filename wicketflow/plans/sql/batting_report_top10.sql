-- The ten highest career run scorers.
SELECT row_number() OVER (ORDER BY career_runs DESC NULLS FIRST, player_name)::INTEGER AS place,
       player_name AS player, career_runs, avg_strike_rate, highest_score, innings_count AS innings
FROM batting_careers
QUALIFY place <= 10
