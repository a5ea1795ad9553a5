-- Each file's shares of every value, compared one by one with those of all earlier files.
WITH {cleaned_rows},
files AS (
  SELECT archivo, row_number() OVER (ORDER BY landed_at, file_id) AS k FROM report_files WHERE archivo IN (SELECT archivo FROM extortion_reports)
),
cells AS (
  SELECT k, column_name, coalesce('=' || value, 'null') AS value
  FROM (SELECT k, conducta, modalidad, arma_medio, sexo, estado_civil, lugar FROM cleaned_rows JOIN files USING (archivo))
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (conducta, modalidad, arma_medio, sexo, estado_civil, lugar))
),
counts AS (SELECT k, column_name, value, count(*) AS n FROM cells GROUP BY ALL),
pairs AS (
  SELECT f.archivo, f.k, c.column_name, c.value,
         coalesce(sum(c.n) FILTER (WHERE c.k = f.k), 0) AS here, coalesce(sum(c.n) FILTER (WHERE c.k < f.k), 0) AS earlier
  FROM files f JOIN counts c ON c.k <= f.k GROUP BY ALL
),
shares AS (
  SELECT *, here / sum(here) OVER w AS p, earlier / nullif(sum(earlier) OVER w, 0) AS q FROM pairs WINDOW w AS (PARTITION BY k, column_name)
)
SELECT archivo, column_name, sum(abs(p - q)) / 2 AS distance, count(*) FILTER (WHERE here > 0 AND earlier = 0) AS new_values
FROM shares GROUP BY archivo, column_name
