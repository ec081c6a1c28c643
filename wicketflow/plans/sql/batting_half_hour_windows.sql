-- The stored batting windows, regrouped by the half hour in which they start.
SELECT player_name, half_hour AS window_start, half_hour + INTERVAL 30 MINUTE AS window_end,
       sum(total_runs)::BIGINT AS runs_in_window,
       avg(strike_rate)::DOUBLE AS window_strike_rate
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, window_start) AS half_hour FROM batting_stats)
GROUP BY player_name, half_hour
