-- Each batter's figures from season to season.
SELECT *, if(balls_faced > 0, 100 * runs / balls_faced, 0) AS strike_rate,
       runs - lag(runs) OVER in_order AS runs_change,
       avg(runs) OVER (in_order ROWS 4 PRECEDING) AS recent_mean_runs
FROM (SELECT player_name, season, count(*) AS innings,
             coalesce(sum(runs), 0)::BIGINT AS runs,
             coalesce(sum(balls_faced), 0)::BIGINT AS balls_faced
      FROM batting_cards
      WHERE player_name <> '' AND season IS NOT NULL
      GROUP BY player_name, season)
WINDOW in_order AS (PARTITION BY player_name ORDER BY season)
