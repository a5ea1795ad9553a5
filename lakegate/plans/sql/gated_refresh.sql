-- Outcome of the gated refresh: all three tables published with their row counts, or none.
WITH input AS (SELECT 'all' AS g, * EXCLUDE (archivo) FROM extortion_reports),
rules AS (SELECT * FROM quality_rules WHERE suite = 'bronze_incidents'),
{rule_report},
{silver},
aged AS (
  SELECT sexo FROM silver
  WHERE sexo IS NOT NULL AND regexp_matches(edad, '^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$')
    AND trunc(TRY_CAST(regexp_extract(edad, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1) AS DOUBLE)) > 0
),
verdict AS (SELECT bool_and(success) AS ok FROM report),
counts AS (
  SELECT 'silver' AS table_name, (SELECT count(*) FROM silver) AS n
  UNION ALL SELECT 'casos_modalidad', (SELECT count(DISTINCT modalidad) FROM silver)
  UNION ALL SELECT 'edad_promedio_sexo', (SELECT count(DISTINCT sexo) FROM aged)
)
SELECT table_name, (SELECT ok FROM verdict) AS published, CASE WHEN (SELECT ok FROM verdict) THEN n END AS row_count
FROM counts
