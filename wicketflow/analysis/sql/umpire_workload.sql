-- Each umpire's matches, venues and most frequent colleague.
WITH duties AS (
    SELECT match_id, venue, match_date, unnest(list_distinct(umpires)) AS umpire FROM current_matches
),
partners AS (
    SELECT own.umpire, other.umpire AS partner, count(*) AS shared
    FROM duties AS own JOIN duties AS other USING (match_id)
    WHERE own.umpire <> other.umpire
    GROUP BY own.umpire, other.umpire
    QUALIFY row_number() OVER (PARTITION BY own.umpire ORDER BY shared DESC, partner) = 1
)
SELECT umpire, count(*) AS matches, count(DISTINCT venue) AS venues,
       min(match_date) AS first_date, max(match_date) AS last_date,
       partner AS usual_partner, coalesce(shared, 0) AS partner_matches
FROM duties LEFT JOIN partners USING (umpire)
GROUP BY umpire, partner, shared
