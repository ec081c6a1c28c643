-- The ten leading run scorers and wicket takers of every season.
SELECT season, discipline,
       row_number() OVER (
           PARTITION BY season, discipline ORDER BY coalesce(sum(score), 0) DESC, player_name
       )::INTEGER AS place,
       player_name, coalesce(sum(score), 0)::BIGINT AS total, count(*) AS cards
FROM (SELECT season, 'batting' AS discipline, player_name, runs AS score FROM batting_cards
      UNION ALL
      SELECT season, 'bowling', bowler_name, wickets FROM bowling_cards)
WHERE season IS NOT NULL AND player_name <> ''
GROUP BY season, discipline, player_name
QUALIFY place <= 10
