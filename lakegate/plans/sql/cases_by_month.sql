-- Silver rows per incident month.
WITH {silver}, {dated}
SELECT strftime(incident_date, '%Y-%m') AS month, count(*) AS cases
FROM dated WHERE incident_date IS NOT NULL GROUP BY 1
