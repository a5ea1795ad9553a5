-- Each file's predecessor in landing order and the hours between them.
SELECT file_id, landed_at,
       lag(file_id) OVER w AS previous_file_id,
       epoch(landed_at - lag(landed_at) OVER w) / 3600.0 AS gap_hours
FROM report_files
WINDOW w AS (ORDER BY landed_at, file_id)
