-- Cases by modality and sex, modality subtotals and the grand total.
WITH {silver}, m AS (SELECT modalidad, sexo FROM silver WHERE modalidad IS NOT NULL)
SELECT 'detail' AS level, modalidad, sexo, count(*) AS cases FROM m GROUP BY modalidad, sexo
UNION ALL
SELECT 'modalidad', modalidad, NULL, count(*) FROM m GROUP BY modalidad
UNION ALL
SELECT 'total', NULL, NULL, count(*) FROM m
