-- The spread of each batter's match scores.
SELECT player_name, count(*) AS matches, avg(score) AS mean_runs,
       quantile_cont(score::DOUBLE, 0.5) AS median_runs,
       stddev_samp(score) AS stddev_runs,
       stddev_runs / nullif(mean_runs, 0) AS variation
FROM (SELECT player_name, coalesce(sum(runs), 0)::BIGINT AS score
      FROM batting_events
      WHERE player_name IS NOT NULL AND match_id IS NOT NULL
      GROUP BY player_name, match_id)
GROUP BY player_name
