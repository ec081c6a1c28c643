-- Each bowler's card figures, with overs counted as balls.
SELECT *, wickets / spells AS wickets_per_spell,
       CASE WHEN wickets > 0 THEN runs_conceded / wickets END AS runs_per_wicket,
       CASE WHEN wickets > 0 THEN balls / wickets END AS balls_per_wicket,
       CASE WHEN balls > 0 THEN 6 * runs_conceded / balls END AS true_economy
FROM (SELECT bowler_name, count(*) AS spells,
             coalesce(sum(wickets), 0)::BIGINT AS wickets,
             coalesce(sum(conceded), 0)::BIGINT AS runs_conceded,
             coalesce(sum(10 * overs - 4 * trunc(overs)), 0)::BIGINT AS balls
      FROM bowling_cards
      WHERE bowler_name <> ''
      GROUP BY bowler_name)
