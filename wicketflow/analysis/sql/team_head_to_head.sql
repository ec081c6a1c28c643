-- The record between every two teams that have met.
SELECT team AS team_a, opponent AS team_b, count(*) AS matches,
       count(*) FILTER (is_win) AS wins_a,
       count(*) FILTER (NOT is_win) AS wins_b,
       count(*) FILTER (is_win IS NULL) AS undecided,
       max(match_date) AS last_met
FROM team_results
WHERE team < opponent
GROUP BY team, opponent
