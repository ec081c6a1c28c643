-- The match announcements of the feed as typed columns.
SELECT message_id,
       doc ->> '$.match_id' AS match_id,
       try_cast(regexp_extract(doc ->> '$.date', '^\d{4}-\d\d-\d\d$') AS DATE) AS match_date,
       doc ->> '$.venue' AS venue,
       doc ->> '$.team1' AS team1,
       doc ->> '$.team2' AS team2,
       doc ->> '$.toss_winner' AS toss_winner,
       doc ->> '$.match_winner' AS match_winner,
       doc ->> '$.result_type' AS result_type,
       CASE WHEN json_type(doc, '$.umpires') = 'ARRAY' THEN doc ->> '$.umpires[*]' END AS umpires
FROM feed_objects
WHERE topic = 'match_details'
