-- The cases-per-modality ranking with its 1-based position.
WITH {silver},
cases AS (
  SELECT modalidad, count(*) AS total_casos FROM silver WHERE modalidad IS NOT NULL GROUP BY modalidad
)
SELECT row_number() OVER (ORDER BY total_casos DESC, modalidad) AS position, modalidad, total_casos
FROM cases
