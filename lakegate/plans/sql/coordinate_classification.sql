-- Silver rows per coordinate class.
WITH {silver},
c AS (
  SELECT latitud, longitud,
         regexp_matches(latitud, '^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$') AS lat_ok,
         regexp_matches(longitud, '^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$') AS lon_ok
  FROM silver
),
v AS (
  SELECT *,
         CASE WHEN lat_ok THEN TRY_CAST(regexp_extract(latitud, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1) AS DECIMAL(38, 18)) END AS la,
         CASE WHEN lon_ok THEN TRY_CAST(regexp_extract(longitud, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1) AS DECIMAL(38, 18)) END AS lo
  FROM c
)
SELECT CASE WHEN latitud IS NULL OR longitud IS NULL THEN 'missing'
            WHEN NOT lat_ok OR NOT lon_ok THEN 'unparseable'
            WHEN la = 0 AND lo = 0 THEN 'zero'
            WHEN NOT (la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180)
                 AND lo BETWEEN -90 AND 90 AND la BETWEEN -180 AND 180 THEN 'swapped'
            WHEN NOT (la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180) THEN 'out_of_range'
            ELSE 'valid' END AS class,
       count(*) AS rows
FROM v GROUP BY 1
