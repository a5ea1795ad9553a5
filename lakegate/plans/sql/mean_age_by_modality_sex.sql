-- Counted rows and mean positive age per modality and sex.
WITH {silver},
aged AS (
  SELECT modalidad, sexo, TRY_CAST(regexp_extract(edad, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS age
  FROM silver
  WHERE modalidad IS NOT NULL AND sexo IS NOT NULL AND regexp_matches(edad, '^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$')
)
SELECT modalidad, sexo, count(*) AS cases, avg(age) AS edad_promedio FROM aged WHERE trunc(age) > 0 GROUP BY 1, 2
