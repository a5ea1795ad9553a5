-- Per file: rows, rows with an incident date, rows dated more than 60 days before landing.
WITH r AS (
  SELECT archivo, trim(fecha_hecho, ' ') AS fh FROM extortion_reports
),
d AS (
  SELECT archivo,
    coalesce(
      CASE WHEN regexp_matches(fh, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(fh, 1, 10) AS DATE) END,
      CASE WHEN regexp_matches(fh, '^\d{2}/\d{2}/\d{4}')
           THEN TRY_CAST(substr(fh, 7, 4) || '-' || substr(fh, 4, 2) || '-' || substr(fh, 1, 2) AS DATE) END
    ) AS incident_date
  FROM r
)
SELECT d.archivo, count(*) AS rows, count(incident_date) AS dated_rows,
       count(*) FILTER (WHERE CAST(f.landed_at AS DATE) - incident_date > 60) AS late_rows
FROM d LEFT JOIN report_files f ON f.archivo = d.archivo
GROUP BY d.archivo
