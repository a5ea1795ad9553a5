-- Silver rows per district and incident month.
WITH {silver}, {dated}
SELECT codigo_comuna, strftime(incident_date, '%Y-%m') AS month, count(*) AS cases
FROM dated WHERE incident_date IS NOT NULL AND codigo_comuna IS NOT NULL GROUP BY 1, 2
