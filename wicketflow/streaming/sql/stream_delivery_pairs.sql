-- The batting and bowling events that share a match and a moment.
SELECT batting.event_id AS batting_event_id, bowling.event_id AS bowling_event_id,
       match_id, event_time, player_name, bowler_name, runs, wickets,
       runs_conceded::BIGINT - runs AS extras
FROM batting_events AS batting JOIN bowling_events AS bowling USING (match_id, event_time)
