-- The batting and bowling messages that cannot be counted in full.
SELECT message_id, topic,
       CASE WHEN doc IS NULL THEN 'not_an_object'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN if(topic = 'batting', player_name, bowler_name) IS NULL THEN 'no_name'
            WHEN if(topic = 'batting', runs, wickets) IS NULL
              OR if(topic = 'batting', coalesce(balls, balls_faced), runs_conceded) IS NULL
            THEN 'bad_count' END AS reason
FROM feed_events
WHERE topic IN ('batting', 'bowling') AND reason IS NOT NULL
