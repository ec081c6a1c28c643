-- Each bowler's figures from season to season.
SELECT *, wickets - lag(wickets) OVER in_order AS wickets_change,
       avg(wickets) OVER (in_order ROWS 4 PRECEDING) AS recent_mean_wickets
FROM (SELECT bowler_name, season, count(*) AS spells,
             coalesce(sum(wickets), 0)::BIGINT AS wickets,
             coalesce(sum(conceded), 0)::BIGINT AS runs_conceded,
             if(sum(overs) > 0, runs_conceded / sum(overs)::DOUBLE, 0) AS economy_rate
      FROM bowling_cards
      WHERE bowler_name <> '' AND season IS NOT NULL
      GROUP BY bowler_name, season)
WINDOW in_order AS (PARTITION BY bowler_name ORDER BY season)
