-- The messages of the three event topics, each with the fields of its own topic.
SELECT message_id, topic,
       CASE WHEN topic = 'batting' THEN player_name END AS player_name,
       CASE WHEN topic = 'batting' THEN runs END AS runs,
       CASE WHEN topic = 'batting' THEN coalesce(balls, balls_faced) END AS balls,
       CASE WHEN topic = 'bowling' THEN bowler_name END AS bowler_name,
       CASE WHEN topic = 'bowling' THEN wickets END AS wickets,
       CASE WHEN topic = 'bowling' THEN runs_conceded END AS runs_conceded,
       CASE WHEN topic = 'match_stats' THEN total_score END AS total_score,
       CASE WHEN topic = 'match_stats' THEN run_rate END AS run_rate,
       CASE WHEN topic = 'match_stats' THEN overs_completed END AS overs_completed,
       match_id, event_type, event_time
FROM feed_events
WHERE topic IN ('batting', 'bowling', 'match_stats')
