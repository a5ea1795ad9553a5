-- Neighbourhood codes written with more than one name, with the most used name and its share.
WITH {silver},
per_name AS (
  SELECT codigo_barrio, barrio, count(*) AS n FROM silver
  WHERE codigo_barrio IS NOT NULL AND barrio IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY codigo_barrio ORDER BY n DESC, barrio) AS rk,
         count(*) OVER (PARTITION BY codigo_barrio) AS names, sum(n) OVER (PARTITION BY codigo_barrio) AS rows
  FROM per_name
)
SELECT codigo_barrio, names, CAST(rows AS BIGINT) AS rows, barrio AS main_name, n / rows AS main_share
FROM ranked WHERE rk = 1 AND names > 1
