-- Per day, the batting events that arrive out of order or after their window has closed.
WITH marked AS (
    SELECT *,
           max(event_time) OVER (
               ORDER BY received_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS mark,
           time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 30 MINUTE <= mark AS is_late
    FROM batting_events
)
SELECT received_at::DATE AS received_day, count(*) AS event_count,
       count(*) FILTER (event_time IS NULL) AS untimed,
       count(*) FILTER (event_time < mark) AS out_of_order,
       count(*) FILTER (is_late) AS late,
       coalesce(sum(runs) FILTER (is_late), 0)::BIGINT AS late_runs
FROM marked
GROUP BY received_day
