-- Bar order, bubble size and colour scale of every named batter.
SELECT player_name, career_runs, avg_strike_rate, innings_count AS innings,
       3 * highest_score::BIGINT AS bubble_size,
       row_number() OVER (ORDER BY avg_strike_rate::VARCHAR::DECIMAL(20, 6), player_name) AS bar_position,
       (avg_strike_rate - min(avg_strike_rate) OVER ())
           / coalesce(nullif(max(avg_strike_rate) OVER () - min(avg_strike_rate) OVER (), 0), 1)
           AS scaled_strike_rate
FROM batting_careers
WHERE player_name IS NOT NULL
