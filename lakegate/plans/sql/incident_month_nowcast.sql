-- First reports by incident month and delay, completed with the growth that older months had.
WITH {cleaned_rows},
keyed AS (
  SELECT c.*, f.landed_at, f.file_id FROM cleaned_rows c JOIN report_files f ON f.archivo = c.archivo WHERE c.id_caso IS NOT NULL
),
silver AS (
  SELECT * FROM keyed QUALIFY row_number() OVER (
    PARTITION BY id_caso
    ORDER BY landed_at, file_id, fecha_hecho NULLS FIRST, fecha_ingestion NULLS FIRST, cantidad NULLS FIRST, conducta NULLS FIRST,
             modalidad NULLS FIRST, arma_medio NULLS FIRST, sexo NULLS FIRST, edad NULLS FIRST, estado_civil NULLS FIRST) = 1
),
{dated},
months AS (
  SELECT year(incident_date) * 12 + month(incident_date) - 1 AS m, year(landed_at) * 12 + month(landed_at) - 1 AS landed FROM dated
  WHERE incident_date IS NOT NULL
),
cases AS (SELECT m, landed - m AS d FROM months WHERE landed >= m),
latest AS (SELECT max(year(landed_at) * 12 + month(landed_at) - 1) AS t FROM report_files),
listed AS (SELECT m, count(*) AS reported, (SELECT t FROM latest) - m AS age FROM cases GROUP BY m),
delays AS (SELECT unnest(range(0, (SELECT max(age) FROM listed))) AS d),
factors AS (
  SELECT delays.d, coalesce(sum((SELECT count(*) FROM cases c WHERE c.m = l.m AND c.d <= delays.d + 1))
         / nullif(sum((SELECT count(*) FROM cases c WHERE c.m = l.m AND c.d <= delays.d)), 0), 1) AS f
  FROM delays JOIN listed l ON l.age >= delays.d + 1 GROUP BY delays.d
),
grown AS (SELECT l.m, l.reported, l.reported * coalesce((SELECT product(f) FROM factors WHERE d >= l.age), 1) AS expected FROM listed l)
SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS month, reported, expected, reported / expected AS completeness FROM grown
