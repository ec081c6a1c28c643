-- The players that each request selects.
SELECT * FROM selected_players
