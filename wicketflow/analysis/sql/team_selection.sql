-- Six batters and five other bowlers per team and season.
WITH squads AS (
    SELECT team, season, player_name, bool_or(batted) AS bats, bool_or(NOT batted) AS bowls,
           coalesce(sum(runs), 0)::BIGINT AS runs, coalesce(sum(wickets), 0)::BIGINT AS wickets
    FROM (SELECT team, season, player_name, runs, 0 AS wickets, true AS batted FROM batting_cards
          UNION ALL
          SELECT team, season, bowler_name, 0, wickets, false FROM bowling_cards)
    WHERE team IS NOT NULL AND season IS NOT NULL AND player_name <> ''
    GROUP BY team, season, player_name
),
batters AS (
    SELECT team, season, player_name, 'batter' AS picked_as,
           (row_number() OVER by_runs)::INTEGER AS pick_no, runs, wickets
    FROM squads
    WHERE bats
    WINDOW by_runs AS (PARTITION BY team, season ORDER BY runs DESC, player_name)
    QUALIFY pick_no <= 6
)
SELECT * FROM batters
UNION ALL
SELECT team, season, player_name, 'bowler',
       (row_number() OVER by_wickets)::INTEGER AS pick_no, runs, wickets
FROM squads ANTI JOIN batters USING (team, season, player_name)
WHERE bowls
WINDOW by_wickets AS (PARTITION BY team, season ORDER BY wickets DESC, player_name)
QUALIFY pick_no <= 5
