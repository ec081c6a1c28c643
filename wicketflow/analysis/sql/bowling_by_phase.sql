-- Each bowler's figures by the phase that the next score snapshot shows.
SELECT bowler_name,
       coalesce(phase, 'unknown') AS phase,
       count(*) AS deliveries,
       coalesce(sum(wickets), 0)::BIGINT AS wickets,
       coalesce(sum(runs_conceded), 0)::BIGINT AS runs_conceded,
       6 * coalesce(sum(runs_conceded), 0) / count(*) AS economy_rate
FROM bowling_events AS ball
ASOF LEFT JOIN over_ends
    ON ball.match_id = over_ends.match_id AND ball.event_time <= over_ends.event_time
WHERE bowler_name IS NOT NULL
GROUP BY ALL
