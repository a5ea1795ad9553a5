-- Every window of every size around each cell, scored one by one.
WITH silver AS (SELECT * FROM {query:silver_latest_by_case}),
{dated},
v AS (
  SELECT year(incident_date) * 12 + month(incident_date) - 1 AS m,
         TRY_CAST(nullif(regexp_extract(latitud, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1), '') AS DECIMAL(38, 18)) AS la,
         TRY_CAST(nullif(regexp_extract(longitud, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1), '') AS DECIMAL(38, 18)) AS lo
  FROM dated WHERE incident_date IS NOT NULL
),
counts AS (
  SELECT CAST(floor(la * 100) AS INTEGER) AS x, CAST(floor(lo * 100) AS INTEGER) AS y, m, count(*) AS n
  FROM v WHERE la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180 AND NOT (la = 0 AND lo = 0) GROUP BY ALL
),
total AS (SELECT sum(n) AS t FROM counts),
cells AS (SELECT DISTINCT x, y FROM counts),
series AS (
  SELECT c.x, c.y, w.width, o.m, sum(o.n) AS n
  FROM cells c, (SELECT unnest([1, 3, 5, 7]) AS width) w, counts o
  WHERE abs(o.x - c.x) <= w.width // 2 AND abs(o.y - c.y) <= w.width // 2 GROUP BY ALL
),
squares AS (SELECT x, y, width, sum(n) AS square FROM series GROUP BY ALL),
runs AS (SELECT unnest(range(1, 13)) AS len),
windows AS (
  SELECT x, y, width, m - b.back AS a, len, sum(n) AS cases
  FROM series, runs, (SELECT unnest(range(0, 12)) AS back) b WHERE b.back < len GROUP BY ALL
),
spans AS (
  SELECT a, len, (SELECT coalesce(sum(n), 0) FROM counts WHERE m BETWEEN a AND a + len - 1) AS anywhere FROM (SELECT DISTINCT a, len FROM windows)
),
scored AS (
  SELECT w.*, square * anywhere / t AS expected, t
  FROM windows w JOIN squares USING (x, y, width) JOIN spans USING (a, len), total
),
ranked AS (
  SELECT *, cases * ln(cases / expected) + CASE WHEN t > cases THEN (t - cases) * ln((t - cases) / (t - expected)) ELSE 0 END AS score
  FROM scored WHERE cases > expected
)
SELECT x AS lat_cell, y AS lon_cell, width, printf('%04d-%02d', a // 12, a % 12 + 1) AS first_month,
       printf('%04d-%02d', (a + len - 1) // 12, (a + len - 1) % 12 + 1) AS last_month, cases, expected, score, score >= 20 AS is_cluster
FROM ranked
QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY round(score, 9) DESC, width, len, a) = 1
