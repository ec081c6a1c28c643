-- The groups of teams linked by any chain of matches, from the transitive closure.
WITH RECURSIVE reached (team, other) AS (
    SELECT team, team FROM team_results
    UNION
    SELECT reached.team, links.opponent
    FROM reached JOIN (SELECT DISTINCT team, opponent FROM team_results) AS links ON other = links.team
)
SELECT team, group_name, count(*) OVER same_group AS group_teams,
       (sum(played) OVER same_group // 2)::BIGINT AS group_matches
FROM (SELECT team, min(other) AS group_name FROM reached GROUP BY team)
JOIN (SELECT team, count(*) AS played FROM team_results GROUP BY team) USING (team)
WINDOW same_group AS (PARTITION BY group_name)
