-- Every subset of two or more attributes, counted over all silver rows.
WITH {silver},
rows_ AS (SELECT row_number() OVER () AS rid, modalidad, arma_medio, lugar, sexo, estado_civil, codigo_comuna FROM silver),
items AS (
  SELECT rid, column_name || '=' || value AS item
  FROM (UNPIVOT rows_ ON modalidad, arma_medio, lugar, sexo, estado_civil, codigo_comuna INTO NAME column_name VALUE value)
),
total AS (SELECT count(*) AS n FROM silver),
singles AS (SELECT item, count(*) / (SELECT n FROM total) AS share FROM items GROUP BY item),
own AS (SELECT rid, list_sort(list(item)) AS own FROM items GROUP BY rid),
masks AS (SELECT unnest(range(1, 64)) AS mask),
subsets AS (
  SELECT list_filter(own, lambda x, i: (mask >> (i - 1)) & 1 = 1) AS items
  FROM own, masks WHERE mask < (1 << len(own)) AND bit_count(mask) > 1
),
counted AS (SELECT items, count(*) AS cases FROM subsets GROUP BY items HAVING count(*) / (SELECT n FROM total) >= 0.01)
SELECT c.items, c.cases, c.cases / (SELECT n FROM total) AS share,
       c.cases / (SELECT n FROM total) / (SELECT product(s.share) FROM singles s WHERE list_contains(c.items, s.item)) AS lift
FROM counted c
