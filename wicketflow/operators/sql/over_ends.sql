-- The overs completed at each moment at which a match has a usable score snapshot.
SELECT match_id, event_time,
       arg_min(overs_completed, event_id) AS overs,
       CASE WHEN overs <= 6 THEN 'opening' WHEN overs <= 15 THEN 'middle' ELSE 'closing' END AS phase
FROM match_stats
WHERE overs_completed IS NOT NULL AND match_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY match_id, event_time
