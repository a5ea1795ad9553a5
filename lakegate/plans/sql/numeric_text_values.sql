-- Every distinct raw text of the numeric columns read as a number.
WITH cells AS (
  UNPIVOT (SELECT cantidad, edad, latitud, longitud FROM extortion_reports) ON COLUMNS(*) INTO NAME column_name VALUE raw
),
d AS (SELECT DISTINCT column_name, raw FROM cells),
parsed AS (
  SELECT column_name, raw,
         regexp_matches(raw, '^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$') AS numeric,
         regexp_extract(raw, '^\s*([+-]?)', 1) AS sign,
         regexp_extract(raw, '^\s*[+-]?([0-9]*)', 1) AS whole,
         regexp_extract(raw, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1) AS body
  FROM d
)
SELECT column_name, raw, numeric,
       CASE WHEN numeric THEN CAST(body AS DOUBLE) END AS as_number,
       CASE WHEN numeric THEN TRY_CAST(sign || CASE WHEN whole = '' THEN '0' ELSE whole END AS INTEGER) END AS truncated
FROM parsed
