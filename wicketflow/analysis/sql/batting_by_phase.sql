-- Each batter's scoring by the phase that the next score snapshot shows.
SELECT player_name,
       coalesce(phase, 'unknown') AS phase,
       count(*) AS event_count,
       coalesce(sum(runs), 0)::BIGINT AS runs,
       coalesce(sum(balls), 0)::BIGINT AS balls,
       100 * coalesce(sum(runs), 0) / nullif(sum(balls), 0) AS strike_rate
FROM batting_events AS ball
ASOF LEFT JOIN over_ends
    ON ball.match_id = over_ends.match_id AND ball.event_time <= over_ends.event_time
WHERE player_name IS NOT NULL
GROUP BY ALL
