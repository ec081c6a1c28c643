-- Both careers of everyone who bats and bowls.
SELECT player_name, career_runs, avg_strike_rate, innings_count,
       career_wickets, avg_economy, spells_bowled
FROM batting_careers JOIN bowling_careers ON player_name IS NOT DISTINCT FROM bowler_name
