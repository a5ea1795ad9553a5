-- Mean numeric age per district.
WITH {silver}
SELECT codigo_comuna, avg(TRY_CAST(regexp_extract(edad, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1) AS DOUBLE)) AS edad_media
FROM silver GROUP BY codigo_comuna
