-- Cases by ISO weekday and hour of a valid incident date and time.
WITH {silver},
t AS (
  SELECT coalesce(
    CASE WHEN regexp_matches(fecha_hecho, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
         THEN TRY_CAST(replace(fecha_hecho, 'T', ' ') AS TIMESTAMP) END,
    CASE WHEN regexp_matches(fecha_hecho, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')
         THEN TRY_CAST(substr(fecha_hecho, 7, 4) || '-' || substr(fecha_hecho, 4, 2) || '-' || substr(fecha_hecho, 1, 2)
                       || ' ' || substr(fecha_hecho, 12, 5) || ':00' AS TIMESTAMP) END) AS ts
  FROM silver
)
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS cases
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
