-- Exact and padding-only copies inside every landed file.
WITH {cleaned_rows},
per_file AS (
  SELECT archivo, count(*) AS n FROM extortion_reports GROUP BY archivo
),
raw AS (
  SELECT archivo, count(*) AS n FROM (SELECT DISTINCT * FROM extortion_reports) GROUP BY archivo
),
clean AS (
  SELECT archivo, count(*) AS n FROM (SELECT DISTINCT * FROM cleaned_rows) GROUP BY archivo
)
SELECT p.archivo, p.n AS rows, p.n - r.n AS exact_copies, r.n - c.n AS near_copies
FROM per_file p JOIN raw r USING (archivo) JOIN clean c USING (archivo)
