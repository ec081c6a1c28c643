-- The stored batting windows after those of the archive have replaced them.
SELECT new.*, if(old.window_start IS NULL, 'inserted', 'updated') AS origin
FROM archive_batting_windows AS new
LEFT JOIN (SELECT DISTINCT window_start, window_end, player_name FROM batting_stats) AS old
       ON old.window_start = new.window_start AND old.window_end = new.window_end
      AND old.player_name IS NOT DISTINCT FROM new.player_name
UNION ALL
SELECT window_start, window_end, player_name, total_runs, balls_faced, strike_rate, 'kept'
FROM batting_stats AS old
ANTI JOIN archive_batting_windows AS new
       ON old.window_start = new.window_start AND old.window_end = new.window_end
      AND old.player_name IS NOT DISTINCT FROM new.player_name
