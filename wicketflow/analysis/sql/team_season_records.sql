-- Each team's results and longest winning run per season.
WITH islands AS (
    SELECT team, year(match_date)::INTEGER AS season, is_win,
           row_number() OVER (PARTITION BY team, season ORDER BY match_date, match_id)
           - row_number() OVER (PARTITION BY team, season, is_win ORDER BY match_date, match_id) AS island
    FROM team_results
    WHERE match_date IS NOT NULL
)
SELECT team, season, count(*) AS played,
       count(*) FILTER (is_win) AS won,
       count(*) FILTER (NOT is_win) AS lost,
       count(*) FILTER (is_win IS NULL) AS undecided,
       won / nullif(won + lost, 0) AS win_share,
       coalesce(max(run_length) FILTER (is_win), 0) AS longest_win_run
FROM (SELECT *, count(*) OVER (PARTITION BY team, season, is_win, island) AS run_length FROM islands)
GROUP BY team, season
