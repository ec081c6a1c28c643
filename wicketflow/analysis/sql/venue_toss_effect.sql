-- Per venue, how often the toss winner also wins.
SELECT venue, count(*) AS matches,
       count(*) FILTER (result_type = 'no result') AS no_results,
       count(winner) FILTER (toss_winner IN (team1, team2)) AS toss_matches,
       count(*) FILTER (toss_winner = winner) AS toss_wins,
       toss_wins / nullif(toss_matches, 0) AS toss_win_share
FROM fixtures
GROUP BY venue
