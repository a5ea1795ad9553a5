-- Mean exact age per non-NULL sex over rows whose numeric age, truncated toward zero, is above 0.
WITH {silver},
aged AS (
  SELECT sexo, TRY_CAST(regexp_extract(edad, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS age
  FROM silver
  WHERE sexo IS NOT NULL AND regexp_matches(edad, '^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$')
)
SELECT sexo, avg(age) AS edad_promedio FROM aged WHERE trunc(age) > 0 GROUP BY sexo
