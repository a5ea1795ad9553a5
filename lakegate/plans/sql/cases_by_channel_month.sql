-- Silver rows per channel and incident month.
WITH {silver}, {dated}
SELECT arma_medio, strftime(incident_date, '%Y-%m') AS month, count(*) AS cases
FROM dated WHERE incident_date IS NOT NULL AND arma_medio IS NOT NULL GROUP BY 1, 2
