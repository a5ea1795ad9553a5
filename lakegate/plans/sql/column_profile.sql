-- Filled cells, distinct values and lengths of every silver column.
WITH {silver},
cells AS (
  SELECT * FROM silver UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(value) AS non_null, count(DISTINCT value) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_length, CAST(max(length(value)) AS INTEGER) AS max_length
FROM cells GROUP BY column_name
