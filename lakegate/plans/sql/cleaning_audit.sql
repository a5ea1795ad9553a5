-- How the cleaning changed each column, and the rows it removed.
WITH {silver},
cells AS (
  SELECT * FROM raw_distinct UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
silver_cells AS (
  SELECT * FROM silver UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
changes AS (
  SELECT column_name,
         count(*) FILTER (WHERE value IS NOT NULL AND trim(value, ' ') <> value) AS trimmed_cells,
         count(*) FILTER (WHERE value IS NOT NULL AND trim(value, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '')) AS nullified_cells
  FROM cells GROUP BY column_name
),
nulls AS (SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS null_cells FROM silver_cells GROUP BY column_name),
per_column AS (
  SELECT c.column_name, c.trimmed_cells, c.nullified_cells, coalesce(n.null_cells, 0) AS null_cells, 0 AS rows_removed
  FROM changes c LEFT JOIN nulls n USING (column_name)
)
SELECT * FROM per_column
UNION ALL
SELECT '*', sum(trimmed_cells), sum(nullified_cells), sum(null_cells),
       (SELECT count(*) FROM extortion_reports) - (SELECT count(*) FROM silver)
FROM per_column
