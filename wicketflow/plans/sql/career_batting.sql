-- One career per player of the stored batting windows.
SELECT * FROM batting_careers
