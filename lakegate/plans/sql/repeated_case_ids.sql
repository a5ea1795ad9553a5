-- Case numbers with more than one distinct cleaned content, with their files.
WITH {cleaned_rows},
keyed AS (
  SELECT c.*, f.landed_at FROM cleaned_rows c JOIN report_files f ON f.archivo = c.archivo WHERE c.id_caso IS NOT NULL
),
versions AS (
  SELECT id_caso, count(*) AS versions FROM (SELECT DISTINCT * EXCLUDE (archivo, landed_at) FROM keyed) GROUP BY id_caso
)
SELECT k.id_caso, max(v.versions) AS versions, count(DISTINCT k.archivo) AS files,
       min(k.landed_at) AS first_landed, max(k.landed_at) AS last_landed
FROM keyed k JOIN versions v USING (id_caso)
WHERE v.versions > 1
GROUP BY k.id_caso
