-- The top-level fields and JSON types of each topic.
WITH fields AS (
    SELECT topic, received_at, field.key AS field_name, field.type AS value_type
    FROM feed_objects, LATERAL json_each(doc) AS field
    QUALIFY row_number() OVER (PARTITION BY message_id, field.key ORDER BY field.id DESC) = 1
)
SELECT topic, field_name,
       CASE WHEN value_type = 'VARCHAR' THEN 'string'
            WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(value_type) END AS json_type,
       count(*) AS messages, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fields
GROUP BY ALL
