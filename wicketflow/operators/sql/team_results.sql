-- Every match once for either team.
SELECT match_id, match_date, team1 AS team, team2 AS opponent, winner = team1 AS is_win FROM fixtures
UNION ALL
SELECT match_id, match_date, team2, team1, winner = team2 FROM fixtures
