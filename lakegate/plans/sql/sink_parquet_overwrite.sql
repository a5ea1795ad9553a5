-- Bronze as written once: overwriting it again adds no rows.
SELECT * EXCLUDE (archivo) FROM extortion_reports
