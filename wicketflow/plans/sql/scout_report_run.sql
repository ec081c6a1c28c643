-- The entries of both reports for every request.
SELECT * FROM requested_reports
