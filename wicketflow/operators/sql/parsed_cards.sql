-- The lines of the card files as typed cards.
WITH split AS (
    SELECT *,
           [nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM card_lines
),
headers AS (
    SELECT file_name, line_text AS header, cells AS headings
    FROM split
    WHERE line_no = 1
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1
),
picked AS (
    SELECT line_id, card_kind, card_kind = 'batting' AS bats, card_kind = 'bowling' AS bowls,
           cells[list_position(headings, 'name')] AS player_name,
           CASE WHEN bats THEN cells[list_position(headings, 'runs')] END AS runs_cell,
           CASE WHEN bats THEN cells[list_position(headings, 'ballsFaced')] END AS balls_faced_cell,
           CASE WHEN bowls THEN cells[list_position(headings, 'wickets')] END AS wickets_cell,
           CASE WHEN bowls THEN cells[list_position(headings, 'conceded')] END AS conceded_cell,
           CASE WHEN bowls THEN cells[list_position(headings, 'overs')] END AS overs_cell
    FROM split LEFT JOIN headers USING (file_name)
    WHERE line_text <> '' AND line_text IS DISTINCT FROM header
)
SELECT line_id, card_kind, player_name,
       try_cast(regexp_extract(runs_cell, '^(-?[0-9]+)(\.0)?$', 1) AS INTEGER) AS runs,
       try_cast(regexp_extract(balls_faced_cell, '^(-?[0-9]+)(\.0)?$', 1) AS INTEGER) AS balls_faced,
       try_cast(regexp_extract(wickets_cell, '^(-?[0-9]+)(\.0)?$', 1) AS INTEGER) AS wickets,
       try_cast(regexp_extract(conceded_cell, '^(-?[0-9]+)(\.0)?$', 1) AS INTEGER) AS conceded,
       try_cast(regexp_extract(overs_cell, '^-?[0-9]{1,4}(\.[0-9])?$') AS DECIMAL(5, 1)) AS overs,
       CASE WHEN player_name IS NULL THEN 'no_name'
            WHEN list_count([runs_cell, balls_faced_cell, wickets_cell, conceded_cell, overs_cell])
                 > list_count([runs, balls_faced, wickets, conceded, overs]) THEN 'bad_number'
            ELSE 'ok' END AS status
FROM picked
