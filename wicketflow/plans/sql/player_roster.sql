-- The numbered roster.
SELECT * FROM numbered_roster
