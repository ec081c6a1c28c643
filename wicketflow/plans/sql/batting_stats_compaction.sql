-- The latest stored version of each batting window.
SELECT *, count(*) OVER same_key AS versions
FROM batting_stats
WINDOW same_key AS (PARTITION BY window_start, window_end, player_name)
QUALIFY row_number() OVER (
    same_key ORDER BY batch_id DESC, balls_faced DESC, total_runs DESC, strike_rate DESC
) = 1
