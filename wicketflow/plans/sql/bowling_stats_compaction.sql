-- The latest stored version of each bowling window.
SELECT *, count(*) OVER same_key AS versions
FROM bowling_stats
WINDOW same_key AS (PARTITION BY window_start, window_end, bowler_name)
QUALIFY row_number() OVER (
    same_key ORDER BY batch_id DESC, total_runs_conceded DESC, total_wickets DESC, economy_rate DESC
) = 1
