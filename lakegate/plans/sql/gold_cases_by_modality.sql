-- Cases per non-NULL modality, largest first, ties by modality.
WITH {silver}
SELECT modalidad, count(*) AS total_casos
FROM silver WHERE modalidad IS NOT NULL
GROUP BY modalidad
ORDER BY total_casos DESC, modalidad
