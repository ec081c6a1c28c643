-- The feed, with each payload that is a complete JSON object as `doc`.
SELECT message_id, topic, received_at,
       CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc
FROM (SELECT *, try(decode(payload)) AS text FROM feed_messages)
