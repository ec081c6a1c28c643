-- Every name of the window tables with its role, numbered by role and name.
SELECT row_number() OVER (ORDER BY bowls, bats, player_name NULLS LAST) AS ordinal,
       player_name,
       CASE WHEN NOT bowls THEN 'batsman' WHEN NOT bats THEN 'bowler' ELSE 'all-rounder' END AS role
FROM (SELECT player_name, bool_or(batted) AS bats, bool_or(NOT batted) AS bowls
      FROM (SELECT player_name, true AS batted FROM batting_stats
            UNION ALL
            SELECT bowler_name, false FROM bowling_stats)
      GROUP BY player_name)
