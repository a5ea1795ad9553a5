-- Rows per neighbourhood code and their share of all rows with a code.
WITH {silver}
SELECT codigo_barrio, count(*) AS cases, count(*) / sum(count(*)) OVER () AS share
FROM silver WHERE codigo_barrio IS NOT NULL GROUP BY codigo_barrio
