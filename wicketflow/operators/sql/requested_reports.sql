-- The entries of both reports for every request.
WITH entries AS (
    SELECT 'batting' AS report, player_name, career_runs AS total, avg_strike_rate AS rate,
           highest_score AS best, innings_count AS appearances
    FROM batting_careers
    UNION ALL
    SELECT 'bowling', bowler_name, career_wickets, avg_economy, best_bowling_figures, spells_bowled
    FROM bowling_careers
),
top_ten AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY report ORDER BY total DESC NULLS FIRST, player_name) <= 10
),
listed AS (
    SELECT request_id, entries.* FROM selected_players JOIN entries USING (player_name)
    UNION ALL
    SELECT request_id, top_ten.*
    FROM (SELECT request_id, unnest(['batting', 'bowling']) AS report
          FROM selected_players
          WHERE status <> 'selected')
    JOIN top_ten USING (report)
)
SELECT request_id, report, (row_number() OVER in_report)::INTEGER AS place,
       player_name, total, rate, best, appearances
FROM listed
WINDOW in_report AS (PARTITION BY request_id, report ORDER BY total DESC NULLS FIRST, player_name)
