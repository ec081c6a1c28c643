-- Every distinct timed batting event.
SELECT DISTINCT player_name, runs, balls, match_id, event_time, event_type
FROM batting_events
WHERE event_time IS NOT NULL
