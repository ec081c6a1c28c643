-- The matches between two different teams, with the winner of those that were decided.
SELECT *,
       CASE WHEN result_type IN ('normal', 'super over') AND match_winner IN (team1, team2)
            THEN match_winner END AS winner
FROM current_matches
WHERE team1 <> team2
