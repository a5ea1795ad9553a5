-- The ten most frequent values of every silver column but the free text.
WITH {silver},
cells AS (
  UNPIVOT (SELECT * EXCLUDE (descripcion) FROM silver) ON COLUMNS(*) INTO NAME column_name VALUE value
),
counts AS (
  SELECT column_name, value, count(*) AS cells FROM cells GROUP BY ALL
),
ranked AS (
  SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY cells DESC, value) AS INTEGER) AS rank,
         value, cells
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
