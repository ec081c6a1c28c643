-- One row per ball that both archives know, from the first event that each has for it.
SELECT match_id, event_time, player_name, bowler_name, runs, wickets
FROM (SELECT * FROM batting_events
      QUALIFY row_number() OVER (PARTITION BY match_id, event_time ORDER BY event_id) = 1)
JOIN (SELECT * FROM bowling_events
      QUALIFY row_number() OVER (PARTITION BY match_id, event_time ORDER BY event_id) = 1)
USING (match_id, event_time)
