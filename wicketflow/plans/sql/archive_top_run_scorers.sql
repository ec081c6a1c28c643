-- The ten highest run scorers of the event archive.
SELECT row_number() OVER (ORDER BY sum(total_runs) DESC, player_name)::INTEGER AS place,
       player_name AS player,
       sum(total_runs)::BIGINT AS career_runs,
       avg(strike_rate)::DOUBLE AS avg_strike_rate,
       max(total_runs) AS highest_score,
       count(*) AS innings
FROM archive_batting_windows
WHERE player_name IS NOT NULL
GROUP BY player_name
HAVING career_runs IS NOT NULL
QUALIFY place <= 10
