-- Each batter's score after every ball of a match.
SELECT event_id, match_id, player_name,
       (sum(coalesce(runs, 0)) OVER so_far)::BIGINT AS runs_so_far,
       (sum(coalesce(balls, 0)) OVER so_far)::BIGINT AS balls_so_far,
       100 * runs_so_far / nullif(balls_so_far, 0) AS strike_rate
FROM batting_events
WHERE match_id IS NOT NULL AND player_name IS NOT NULL AND event_time IS NOT NULL
WINDOW so_far AS (PARTITION BY match_id, player_name ORDER BY event_time, event_id)
