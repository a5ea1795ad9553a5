-- Silver rows per sex.
WITH {silver}
SELECT sexo, count(*) AS rows FROM silver GROUP BY sexo
