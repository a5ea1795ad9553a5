-- Written shapes of the two date columns per landed file.
WITH cells AS (
  SELECT * FROM (SELECT archivo, fecha_hecho, fecha_ingestion FROM extortion_reports)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (fecha_hecho, fecha_ingestion))
),
t AS (SELECT archivo, column_name, trim(value, ' ') AS v FROM cells)
SELECT archivo, column_name,
  CASE WHEN v IS NULL THEN 'null'
       WHEN regexp_matches(v, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') AND TRY_CAST(replace(v, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 'iso_datetime'
       WHEN regexp_matches(v, '^\d{4}-\d{2}-\d{2}$') AND TRY_CAST(v AS DATE) IS NOT NULL THEN 'iso_date'
       WHEN regexp_matches(v, '^\d{8}$') AND TRY_CAST(substr(v, 1, 4) || '-' || substr(v, 5, 2) || '-' || substr(v, 7, 2) AS DATE) IS NOT NULL THEN 'compact_date'
       WHEN regexp_matches(v, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')
            AND TRY_CAST(substr(v, 7, 4) || '-' || substr(v, 4, 2) || '-' || substr(v, 1, 2) || ' ' || substr(v, 12, 5) || ':00' AS TIMESTAMP) IS NOT NULL THEN 'dmy_time'
       WHEN regexp_matches(v, '^\d{4}-\d{2}-\d{2}') AND TRY_CAST(substr(v, 1, 10) AS DATE) IS NULL THEN 'invalid_iso'
       ELSE 'other' END AS shape,
  count(*) AS cells
FROM t GROUP BY ALL
