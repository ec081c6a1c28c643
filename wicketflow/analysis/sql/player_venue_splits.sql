-- Each batter's card figures per venue, beside their overall strike rate.
SELECT *, if(balls_faced > 0, 100 * runs / balls_faced, 0) AS strike_rate,
       if(sum(balls_faced) OVER player > 0,
          100 * sum(runs) OVER player / sum(balls_faced) OVER player, 0) AS overall_strike_rate
FROM (SELECT player_name, venue, count(*) AS innings,
             coalesce(sum(runs), 0)::BIGINT AS runs,
             coalesce(sum(balls_faced), 0)::BIGINT AS balls_faced
      FROM batting_cards LEFT JOIN current_matches USING (match_id)
      WHERE player_name <> ''
      GROUP BY player_name, venue)
WINDOW player AS (PARTITION BY player_name)
