-- Silver case number and age with the age read as a number, exact and truncated.
WITH {silver}
SELECT id_caso, edad,
       TRY_CAST(regexp_extract(edad, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1) AS DOUBLE) AS edad_number,
       CASE WHEN regexp_matches(edad, '^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$')
            THEN TRY_CAST(regexp_extract(edad, '^\s*([+-]?)', 1) || coalesce(nullif(regexp_extract(edad, '^\s*[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) END AS edad_truncated
FROM silver
