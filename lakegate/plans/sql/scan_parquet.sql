-- The report table as stored.
SELECT * FROM extortion_reports
