-- One career per player of the stored batting windows.
SELECT player_name,
       sum(total_runs)::BIGINT AS career_runs,
       (100 * sum(strike_rate))::DOUBLE / (100 * count(strike_rate)) AS avg_strike_rate,
       sum(balls_faced)::BIGINT AS total_balls_faced,
       max(total_runs) AS highest_score,
       min(strike_rate) AS lowest_strike_rate,
       count(*) AS innings_count
FROM batting_stats
GROUP BY player_name
