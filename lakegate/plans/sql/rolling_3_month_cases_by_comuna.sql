-- Cases per district and month with the three-month rolling sum.
WITH {silver}, {dated},
counts AS (
  SELECT codigo_comuna, year(incident_date) * 12 + month(incident_date) - 1 AS m, count(*) AS cases
  FROM dated WHERE codigo_comuna IS NOT NULL AND incident_date IS NOT NULL GROUP BY 1, 2
)
SELECT c.codigo_comuna, printf('%04d-%02d', c.m // 12, c.m % 12 + 1) AS month, c.cases,
       (SELECT sum(p.cases) FROM counts p WHERE p.codigo_comuna = c.codigo_comuna AND p.m BETWEEN c.m - 2 AND c.m) AS rolling_3
FROM counts c
