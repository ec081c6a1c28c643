-- The first event, in order of arrival, after which a score is at or past each milestone.
WITH scores AS (
    SELECT *, sum(coalesce(runs, 0)) OVER so_far AS score, sum(coalesce(balls, 0)) OVER so_far AS faced
    FROM batting_events
    WHERE match_id IS NOT NULL AND player_name IS NOT NULL
    WINDOW so_far AS (PARTITION BY match_id, player_name ORDER BY received_at, event_id)
)
SELECT match_id, player_name, milestone, event_id,
       score::BIGINT AS runs_so_far, faced::BIGINT AS balls_so_far
FROM (SELECT *, unnest([50, 100, 150, 200]) AS milestone FROM scores)
WHERE score >= milestone
QUALIFY row_number() OVER (
    PARTITION BY match_id, player_name, milestone ORDER BY received_at, event_id
) = 1
