-- Messages per topic and hour, with the busiest second.
WITH seconds AS (
    SELECT topic, date_trunc('second', received_at) AS second_start, count(*) AS arrivals,
           coalesce(sum(octet_length(payload)), 0) AS bytes
    FROM feed_messages
    GROUP BY ALL
)
SELECT topic, date_trunc('hour', second_start) AS hour_start,
       sum(arrivals)::BIGINT AS messages,
       sum(bytes)::BIGINT AS payload_bytes,
       sum(arrivals) / 3600 AS mean_per_second,
       max(arrivals) AS peak_per_second,
       first(second_start ORDER BY arrivals DESC, second_start) AS peak_at
FROM seconds
GROUP BY topic, hour_start
