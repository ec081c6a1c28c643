-- The stored runs of every player plus those in the feed.
SELECT player_name,
       coalesce(sum(runs) FILTER (NOT is_live), 0)::BIGINT AS stored_runs,
       count(*) FILTER (is_live) AS live_events,
       coalesce(sum(runs) FILTER (is_live), 0)::BIGINT AS live_runs,
       coalesce(sum(runs), 0)::BIGINT AS career_runs
FROM (SELECT player_name, runs, true AS is_live FROM feed_events WHERE topic = 'batting'
      UNION ALL
      SELECT player_name, total_runs, false FROM batting_stats)
WHERE player_name IS NOT NULL
GROUP BY player_name
