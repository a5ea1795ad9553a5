-- Silver rows whose age is above 0 once truncated toward zero.
WITH {silver}
SELECT * FROM silver
WHERE regexp_matches(edad, '^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$')
  AND trunc(TRY_CAST(regexp_extract(edad, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1) AS DOUBLE)) > 0
