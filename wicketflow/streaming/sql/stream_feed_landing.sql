-- Per topic and day, the messages that land in a typed table and those that are rejected.
SELECT topic, received_at::DATE AS received_day,
       count(*) FILTER (lands) AS landed,
       count(*) FILTER (NOT lands) AS rejected,
       count(DISTINCT doc ->> '$.match_id') FILTER (lands) AS matches
FROM (SELECT *, topic IN ('batting', 'bowling', 'match_stats', 'match_details')
                AND doc IS NOT NULL AS lands
      FROM feed_objects)
GROUP BY topic, received_day
