-- Bronze under normalised names (the stored names are already normalised).
SELECT * EXCLUDE (archivo) FROM extortion_reports
