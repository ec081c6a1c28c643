-- Each merged career's default rate, beside the one from balls faced or truly bowled.
WITH batted AS (
    SELECT player_name, coalesce(100 * sum(runs) / nullif(greatest(sum(balls_faced), 0), 0), 0) AS rate
    FROM batting_cards WHERE player_name <> '' GROUP BY ALL
),
bowled AS (
    SELECT bowler_name, coalesce(sum(conceded), 0) AS runs, sum(overs)::DOUBLE AS plain_overs,
           sum(6 * trunc(overs) + 10 * (overs - trunc(overs)))::DOUBLE AS balls
    FROM bowling_cards WHERE bowler_name <> '' GROUP BY ALL
)
SELECT 'batting' AS discipline, player_name, 'cards' AS source,
       rate AS default_rate, rate AS corrected_rate
FROM batted
UNION ALL
SELECT 'batting', player_name, 'windows', avg_strike_rate,
       if(total_balls_faced > 0, 100 * coalesce(career_runs, 0) / total_balls_faced, 0)
FROM batting_careers ANTI JOIN batted USING (player_name)
UNION ALL
SELECT 'bowling', bowler_name, 'cards',
       if(plain_overs > 0, runs / plain_overs, 0), if(balls > 0, 6 * runs / balls, 0)
FROM bowled
UNION ALL
SELECT 'bowling', bowler_name, 'windows', avg_economy, avg_economy
FROM bowling_careers ANTI JOIN bowled USING (bowler_name)
