-- The latest score message of every match.
SELECT match_id, total_score, run_rate, overs_completed, event_time,
       count(*) OVER (PARTITION BY match_id) AS updates
FROM feed_events
WHERE topic = 'match_stats' AND match_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY event_time DESC, message_id DESC) = 1
