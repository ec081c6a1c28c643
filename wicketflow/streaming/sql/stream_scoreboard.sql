-- The latest complete score of every match, with its teams, venue and projected total.
WITH scores AS (
    SELECT match_id, total_score, overs_completed, event_time
    FROM match_stats
    WHERE match_id IS NOT NULL AND event_time IS NOT NULL
      AND total_score IS NOT NULL AND overs_completed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT match_id, team1, team2, venue, total_score, overs_completed, event_time,
       CASE WHEN overs_completed > 0 THEN 20 * total_score::DOUBLE / least(overs_completed, 20)
            END AS projected_total
FROM scores LEFT JOIN current_matches USING (match_id)
