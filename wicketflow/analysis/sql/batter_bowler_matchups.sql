-- Each batter's figures against each bowler.
SELECT player_name, bowler_name, count(DISTINCT match_id) AS matches, count(*) AS deliveries,
       coalesce(sum(runs), 0)::BIGINT AS runs,
       coalesce(sum(wickets), 0)::BIGINT AS wickets,
       100 * coalesce(sum(runs), 0) / count(*) AS runs_per_100
FROM paired_balls
WHERE player_name IS NOT NULL AND bowler_name IS NOT NULL
GROUP BY player_name, bowler_name
