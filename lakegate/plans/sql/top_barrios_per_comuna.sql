-- The five neighbourhood codes with most cases in each district.
WITH {silver},
counts AS (
  SELECT codigo_comuna, codigo_barrio, count(*) AS cases FROM silver
  WHERE codigo_comuna IS NOT NULL AND codigo_barrio IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT codigo_comuna, CAST(row_number() OVER (PARTITION BY codigo_comuna ORDER BY cases DESC, codigo_barrio) AS INTEGER) AS rank,
         codigo_barrio, cases
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 5
