-- One career per bowler of the stored bowling windows.
SELECT * FROM bowling_careers
