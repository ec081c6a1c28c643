-- One summary line per readable match announcement.
SELECT message_id, doc ->> '$.match_id' AS match_id,
       printf('Match ID: %s | %s vs %s at %s | Winner: %s (%s)',
              coalesce(doc ->> '$.match_id', 'null'),
              coalesce(doc ->> '$.team1', 'null'),
              coalesce(doc ->> '$.team2', 'null'),
              coalesce(doc ->> '$.venue', 'null'),
              coalesce(doc ->> '$.match_winner', 'null'),
              coalesce(doc ->> '$.result_type', 'null')) AS summary
FROM feed_objects
WHERE topic = 'match_details' AND doc IS NOT NULL
