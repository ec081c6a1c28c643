-- The latest announcement of each match.
SELECT *
FROM match_details
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY event_id DESC) = 1
