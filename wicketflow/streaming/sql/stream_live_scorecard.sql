-- Each player's batting and bowling figures per match of the feed.
WITH played AS (
    SELECT match_id, player_name, runs, balls FROM feed_events WHERE topic = 'batting'
    UNION ALL BY NAME
    SELECT match_id, bowler_name AS player_name, 1 AS delivery, wickets, runs_conceded
    FROM feed_events
    WHERE topic = 'bowling'
)
SELECT match_id, player_name,
       coalesce(sum(runs), 0)::BIGINT AS runs,
       coalesce(sum(balls), 0)::BIGINT AS balls,
       100 * coalesce(sum(runs), 0) / nullif(sum(balls), 0) AS strike_rate,
       count(delivery) AS deliveries,
       coalesce(sum(wickets), 0)::BIGINT AS wickets,
       coalesce(sum(runs_conceded), 0)::BIGINT AS runs_conceded,
       6 * coalesce(sum(runs_conceded), 0) / sum(delivery) AS economy_rate
FROM played
WHERE match_id IS NOT NULL AND player_name IS NOT NULL
GROUP BY match_id, player_name
