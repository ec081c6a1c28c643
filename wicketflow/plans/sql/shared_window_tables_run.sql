-- Careers over the windows that are left when the archive's (step 2) have replaced the stored ones
-- (step 1), and the feed's (step 3) both. Rates are in hundredths.
WITH balls AS (
    SELECT 2 AS step, 'batting' AS discipline, event_time, player_name, runs AS score, balls AS effort
    FROM batting_events
    UNION ALL SELECT 2, 'bowling', event_time, bowler_name, wickets, runs_conceded FROM bowling_events
    UNION ALL SELECT 3, topic, event_time, player_name, runs, balls
    FROM feed_events WHERE topic = 'batting'
    UNION ALL SELECT 3, topic, event_time, bowler_name, wickets, runs_conceded
    FROM feed_events WHERE topic = 'bowling'
),
summed AS (
    SELECT step, discipline, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, player_name,
           sum(score) AS score, sum(effort) AS effort
    FROM balls WHERE event_time IS NOT NULL GROUP BY ALL
),
versions AS (
    SELECT *, window_start + INTERVAL 15 MINUTE AS window_end, NULL AS batch_id,
           if(discipline = 'bowling', 40 * effort, sign(score) * sign(effort)
              * ((20000 * abs(score) + abs(effort)) // nullif(2 * abs(effort), 0))) AS rate
    FROM summed
    UNION ALL SELECT 1, 'batting', window_start, player_name, total_runs, balls_faced,
                     window_end, batch_id, (100 * strike_rate)::BIGINT FROM batting_stats
    UNION ALL SELECT 1, 'bowling', window_start, bowler_name, total_wickets, total_runs_conceded,
                     window_end, batch_id, (100 * economy_rate)::BIGINT FROM bowling_stats
),
checked AS (
    SELECT * REPLACE (if(abs(rate) < 1e10, rate, NULL) AS rate),
           coalesce(greatest(score, effort) > 2147483647 OR least(score, effort) < -2147483648
                    OR step = 3 AND abs(versions.rate) >= 1e10, false) AS is_held
    FROM versions
),
remaining AS (
    SELECT * FROM checked
    QUALIFY row_number() OVER (
        PARTITION BY discipline, window_start, window_end, player_name, is_held
        ORDER BY step DESC, batch_id DESC, effort DESC, score DESC, rate DESC) = 1
        AND (NOT is_held
             OR step = max(step) OVER (PARTITION BY discipline, window_start, window_end, player_name))
)
SELECT discipline, player_name,
       count(*) FILTER (NOT is_held) AS window_count, count(*) FILTER (is_held) AS held_back,
       (sum(score) FILTER (NOT is_held))::BIGINT AS total,
       (max(score) FILTER (NOT is_held))::INTEGER AS best,
       avg(rate) FILTER (NOT is_held) / 100 AS rate
FROM remaining
GROUP BY discipline, player_name
