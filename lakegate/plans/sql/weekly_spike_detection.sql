-- District-weeks above the mean plus three population standard deviations of the 12 weeks before.
WITH {silver}, {dated},
counts AS (
  SELECT codigo_comuna, incident_date - CAST(isodow(incident_date) - 1 AS INTEGER) AS week_start, count(*) AS cases
  FROM dated WHERE codigo_comuna IS NOT NULL AND incident_date IS NOT NULL GROUP BY 1, 2
),
first_week AS (SELECT min(week_start) AS w0 FROM counts),
stats AS (
  SELECT c.codigo_comuna, c.week_start, c.cases,
         (SELECT coalesce(sum(p.cases), 0) FROM counts p WHERE p.codigo_comuna = c.codigo_comuna
            AND p.week_start >= c.week_start - 84 AND p.week_start < c.week_start) AS s,
         (SELECT coalesce(sum(p.cases * p.cases), 0) FROM counts p WHERE p.codigo_comuna = c.codigo_comuna
            AND p.week_start >= c.week_start - 84 AND p.week_start < c.week_start) AS q,
         c.week_start - 84 >= (SELECT w0 FROM first_week) AS full_history
  FROM counts c
)
SELECT codigo_comuna, week_start, cases,
       CASE WHEN full_history THEN s / 12.0 END AS baseline_mean,
       CASE WHEN full_history THEN sqrt(greatest(12.0 * q - s * s, 0)) / 12.0 END AS baseline_sd,
       coalesce(full_history AND cases > s / 12.0 + 3 * sqrt(greatest(12.0 * q - s * s, 0)) / 12.0, false) AS spike
FROM stats
