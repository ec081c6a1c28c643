-- Bar order, efficiency, bubble size and mean line of every named bowler.
SELECT bowler_name, career_wickets AS wickets, avg_economy AS economy_rate,
       career_wickets / spells_bowled AS wicket_efficiency,
       30 * best_bowling_figures::BIGINT AS bubble_size,
       row_number() OVER (ORDER BY avg_economy::VARCHAR::DECIMAL(20, 6), bowler_name) AS bar_position,
       avg(career_wickets / spells_bowled) OVER () AS mean_efficiency,
       max(avg_economy) OVER () AS max_economy
FROM bowling_careers
WHERE bowler_name IS NOT NULL
