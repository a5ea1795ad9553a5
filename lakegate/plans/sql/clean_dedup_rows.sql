-- Distinct raw bronze rows.
SELECT DISTINCT * EXCLUDE (archivo) FROM extortion_reports
