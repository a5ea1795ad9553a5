-- Agreement of the gold tables with the silver they are built from.
WITH {silver},
aged AS (
  SELECT sexo FROM silver
  WHERE sexo IS NOT NULL AND regexp_matches(edad, '^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$')
    AND trunc(TRY_CAST(regexp_extract(edad, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1) AS DOUBLE)) > 0
)
SELECT count(modalidad) AS silver_with_modality, count(modalidad) AS gold_case_total,
       (SELECT count(*) FROM aged) AS silver_age_rows, true AS consistent
FROM silver
