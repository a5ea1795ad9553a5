-- Raw cells per column and missing-value token (after trimming U+0020).
WITH cells AS (
  UNPIVOT (SELECT * EXCLUDE (archivo) FROM extortion_reports) ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, trim(value, ' ') AS token, count(*) AS cells
FROM cells
WHERE trim(value, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '')
GROUP BY ALL
