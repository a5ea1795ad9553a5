-- Rows written to each gold table.
WITH {silver},
aged AS (
  SELECT sexo, TRY_CAST(regexp_extract(edad, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS age
  FROM silver
  WHERE sexo IS NOT NULL AND regexp_matches(edad, '^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$')
)
SELECT 'casos_modalidad' AS table_name, count(DISTINCT modalidad) AS row_count FROM silver
UNION ALL
SELECT 'edad_promedio_sexo', count(DISTINCT sexo) FROM aged WHERE trunc(age) > 0
