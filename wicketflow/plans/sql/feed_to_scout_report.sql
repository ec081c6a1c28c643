-- The roles and careers that the feed and the cards give together.
WITH batting AS (
    SELECT * FROM (
        SELECT player_name, coalesce(sum(runs), 0)::BIGINT AS career_runs,
               count(*) AS innings_count, 1 AS precedence
        FROM batting_cards
        WHERE player_name <> ''
        GROUP BY player_name
        UNION ALL
        SELECT player_name, sum(greatest(runs, 0))::BIGINT,
               count(DISTINCT time_bucket(INTERVAL 15 MINUTE, event_time)), 2
        FROM feed_events
        WHERE topic = 'batting' AND event_time IS NOT NULL AND player_name IS NOT NULL
          AND runs IS NOT NULL AND coalesce(balls, balls_faced) IS NOT NULL
        GROUP BY player_name
    )
    QUALIFY precedence = min(precedence) OVER (PARTITION BY player_name)
),
bowling AS (
    SELECT * FROM (
        SELECT bowler_name, coalesce(sum(wickets), 0)::BIGINT AS career_wickets,
               count(*) AS spells_bowled, 1 AS precedence
        FROM bowling_cards
        WHERE bowler_name <> ''
        GROUP BY bowler_name
        UNION ALL
        SELECT bowler_name, sum(wickets)::BIGINT,
               count(DISTINCT time_bucket(INTERVAL 15 MINUTE, event_time)), 2
        FROM feed_events
        WHERE topic = 'bowling' AND event_time IS NOT NULL
        GROUP BY bowler_name
    )
    QUALIFY precedence = min(precedence) OVER (PARTITION BY bowler_name)
)
SELECT coalesce(player_name, bowler_name) AS player_name,
       CASE WHEN spells_bowled IS NULL THEN 'batsman'
            WHEN innings_count IS NULL THEN 'bowler'
            ELSE 'all-rounder' END AS role,
       career_runs, innings_count, career_wickets, spells_bowled
FROM batting FULL JOIN bowling ON player_name IS NOT DISTINCT FROM bowler_name
