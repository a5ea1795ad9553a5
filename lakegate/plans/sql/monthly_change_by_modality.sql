-- Cases per modality and month with the previous calendar month's cases.
WITH {silver}, {dated},
counts AS (
  SELECT modalidad, year(incident_date) * 12 + month(incident_date) - 1 AS m, count(*) AS cases
  FROM dated WHERE modalidad IS NOT NULL AND incident_date IS NOT NULL GROUP BY 1, 2
)
SELECT c.modalidad, printf('%04d-%02d', c.m // 12, c.m % 12 + 1) AS month, c.cases,
       coalesce(p.cases, 0) AS previous_cases, c.cases - coalesce(p.cases, 0) AS change
FROM counts c LEFT JOIN counts p ON p.modalidad = c.modalidad AND p.m = c.m - 1
