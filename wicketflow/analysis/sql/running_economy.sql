-- Each bowler's figures after every ball of a match.
SELECT event_id, match_id, bowler_name,
       count(*) OVER so_far AS deliveries_so_far,
       (sum(coalesce(wickets, 0)) OVER so_far)::BIGINT AS wickets_so_far,
       (sum(coalesce(runs_conceded, 0)) OVER so_far)::BIGINT AS conceded_so_far,
       6 * conceded_so_far / deliveries_so_far AS economy_rate
FROM bowling_events
WHERE match_id IS NOT NULL AND bowler_name IS NOT NULL AND event_time IS NOT NULL
WINDOW so_far AS (PARTITION BY match_id, bowler_name ORDER BY event_time, event_id)
