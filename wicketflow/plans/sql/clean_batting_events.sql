-- Every batting event after repair, with its verdict.
SELECT event_id, player_name,
       if(verdict = 'repaired', greatest(runs, 0), runs) AS runs,
       if(verdict = 'repaired', greatest(balls, 1), balls) AS balls,
       verdict
FROM (SELECT *,
             CASE WHEN player_name IS NULL OR runs IS NULL OR balls IS NULL OR event_time IS NULL
                  THEN 'dropped'
                  WHEN runs < 0 OR balls < 1 THEN 'repaired'
                  ELSE 'kept' END AS verdict
      FROM batting_events)
