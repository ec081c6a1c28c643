-- The feed, with every field of the three event topics as a typed column.
SELECT message_id, topic, received_at, doc,
       doc ->> '$.player_name' AS player_name,
       doc ->> '$.bowler_name' AS bowler_name,
       doc ->> '$.match_id' AS match_id,
       doc ->> '$.event_type' AS event_type,
       CASE WHEN json_type(doc, '$.runs') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.runs' AS INTEGER) END AS runs,
       CASE WHEN json_type(doc, '$.balls') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.balls' AS INTEGER) END AS balls,
       CASE WHEN json_type(doc, '$.balls_faced') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.balls_faced' AS INTEGER) END AS balls_faced,
       CASE WHEN json_type(doc, '$.wickets') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.wickets' AS INTEGER) END AS wickets,
       CASE WHEN json_type(doc, '$.runs_conceded') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.runs_conceded' AS INTEGER) END AS runs_conceded,
       CASE WHEN json_type(doc, '$.total_score') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.total_score' AS INTEGER) END AS total_score,
       CASE WHEN json_type(doc, '$.overs_completed') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.overs_completed' AS INTEGER) END AS overs_completed,
       CASE WHEN json_type(doc, '$.run_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> '$.run_rate' AS DOUBLE) END AS run_rate,
       CASE WHEN json_type(doc, '$.timestamp') LIKE '%BIGINT'
                 AND try_cast(doc ->> '$.timestamp' AS BIGINT) BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(try_cast(doc ->> '$.timestamp' AS BIGINT) * 1000000)
            WHEN regexp_full_match(doc ->> '$.timestamp', '[\d-]{10}[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(try_cast(doc ->> '$.timestamp' AS TIMESTAMPTZ)))
            WHEN regexp_full_match(doc ->> '$.timestamp', '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
            THEN try_cast(doc ->> '$.timestamp' AS TIMESTAMP) END AS event_time
FROM feed_objects
