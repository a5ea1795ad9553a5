-- Share of each modality among a district's cases.
WITH {silver},
counts AS (
  SELECT codigo_comuna, modalidad, count(*) AS cases FROM silver
  WHERE codigo_comuna IS NOT NULL AND modalidad IS NOT NULL GROUP BY 1, 2
)
SELECT codigo_comuna, modalidad, cases, cases / sum(cases) OVER (PARTITION BY codigo_comuna) AS share FROM counts
