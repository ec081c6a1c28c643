-- The chart data of every requested report, scaled within that report.
WITH entries AS (
    SELECT *,
           if(report = 'batting', rate, total) AS coloured_by,
           if(report = 'bowling', total / appearances, NULL) AS efficiency
    FROM requested_reports
),
ranged AS (
    SELECT *, min(coloured_by) OVER one_report AS low, max(coloured_by) OVER one_report AS high
    FROM entries
    WINDOW one_report AS (PARTITION BY request_id, report)
)
SELECT request_id, report, place, player_name,
       (row_number() OVER (one_report ORDER BY round(rate, 6), player_name))::INTEGER AS bar_position,
       best::BIGINT * if(report = 'batting', 3, 30) AS bubble_size,
       CASE WHEN coloured_by = low THEN 0 ELSE (coloured_by - low) / (high - low) END AS colour,
       efficiency,
       avg(efficiency) OVER one_report AS mean_efficiency
FROM ranged
WINDOW one_report AS (PARTITION BY request_id, report)
