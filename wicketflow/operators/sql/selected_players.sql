-- The players that each request selects, or one row that says why it selects nobody.
WITH checked AS (
    SELECT *, regexp_full_match(selection, ' *[+-]?[0-9]+ *(, *[+-]?[0-9]+ *)*') AS is_valid
    FROM report_requests
),
picks AS (
    SELECT DISTINCT request_id, ordinal, player_name, role
    FROM (SELECT request_id, unnest(string_split(selection, ',')) AS piece FROM checked WHERE is_valid)
    JOIN numbered_roster ON ordinal = try_cast(trim(piece) AS BIGINT)
)
SELECT request_id, ordinal, player_name, role,
       CASE WHEN ordinal IS NOT NULL THEN 'selected'
            WHEN coalesce(trim(selection, ' '), '') = '' THEN 'empty'
            WHEN is_valid THEN 'unknown'
            ELSE 'invalid' END AS status
FROM checked LEFT JOIN picks USING (request_id)
