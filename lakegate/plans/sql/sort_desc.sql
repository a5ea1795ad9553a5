-- Silver rows per district, largest first.
WITH {silver}
SELECT codigo_comuna, count(*) AS rows FROM silver GROUP BY codigo_comuna ORDER BY rows DESC, codigo_comuna
