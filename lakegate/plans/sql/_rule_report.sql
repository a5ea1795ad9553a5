-- The rule report per group.  Expects CTEs `input` (column g plus the checked
-- columns) and `rules` (rows of the rules table).  Cells are unpivoted and joined
-- with the column rules; table rules use the group sizes and the column list.
cells AS (
  SELECT * FROM input UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (g))))
),
groups AS (SELECT g, count(*) AS n FROM input GROUP BY g),
present AS (SELECT list(DISTINCT column_name) AS cols FROM cells),
col_stats AS (
  SELECT c.g, r.rule_id,
         count(*) AS total,
         count(c.value) AS nonnull,
         count(*) FILTER (WHERE r.kind = 'not_null' AND c.value IS NULL) AS null_bad,
         count(*) FILTER (WHERE r.kind = 'regex' AND c.value IS NOT NULL AND NOT regexp_matches(c.value, r.pattern)) AS regex_bad,
         count(*) FILTER (WHERE r.kind = 'in_set' AND c.value IS NOT NULL AND NOT list_contains(r.value_set, c.value)) AS set_bad,
         count(*) FILTER (WHERE r.kind = 'between' AND c.value IS NOT NULL
                          AND NOT regexp_matches(c.value, '^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$')) AS unparseable,
         count(*) FILTER (WHERE r.kind = 'between' AND regexp_matches(c.value, '^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)\s*$')
                          AND ((r.min_value IS NOT NULL AND trunc(TRY_CAST(regexp_extract(c.value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1) AS DOUBLE)) < r.min_value)
                            OR (r.max_value IS NOT NULL AND trunc(TRY_CAST(regexp_extract(c.value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))\s*$', 1) AS DOUBLE)) > r.max_value))) AS range_bad
  FROM rules r JOIN cells c ON c.column_name = r.column_name
  WHERE r.kind IN ('not_null', 'between', 'in_set', 'regex')
  GROUP BY c.g, r.rule_id
),
measured AS (
  SELECT gr.g, r.rule_id, r.kind, r.column_name, r.mostly, r.note,
    r.kind IN ('not_null', 'between', 'in_set', 'regex') AND NOT list_contains(p.cols, r.column_name) AS missing_column,
    list_filter(r.required_columns, lambda x: NOT list_contains(p.cols, x)) AS missing_names,
    CASE WHEN r.kind = 'row_count' THEN gr.n
         WHEN r.kind = 'columns' THEN len(r.required_columns)
         WHEN s.rule_id IS NULL THEN 0
         WHEN r.kind = 'not_null' THEN s.total ELSE s.nonnull END AS evaluated,
    CASE WHEN r.kind = 'row_count'
           THEN CASE WHEN (r.min_value IS NOT NULL AND gr.n < r.min_value) OR (r.max_value IS NOT NULL AND gr.n > r.max_value) THEN 1 ELSE 0 END
         WHEN r.kind = 'columns' THEN len(list_filter(r.required_columns, lambda x: NOT list_contains(p.cols, x)))
         ELSE coalesce(s.null_bad + s.regex_bad + s.set_bad + s.range_bad, 0) END AS unexpected,
    coalesce(s.unparseable, 0) AS unparseable
  FROM groups gr CROSS JOIN rules r CROSS JOIN present p
  LEFT JOIN col_stats s ON s.g = gr.g AND s.rule_id = r.rule_id
),
report AS (
  SELECT g, CAST(rule_id AS BIGINT) AS rule_id, kind, column_name,
         CAST(evaluated AS BIGINT) AS evaluated, CAST(unexpected AS BIGINT) AS unexpected, CAST(unparseable AS BIGINT) AS unparseable,
         CASE WHEN kind IN ('row_count', 'columns') THEN NULL ELSE mostly END AS mostly,
         CASE WHEN kind IN ('row_count', 'columns') THEN unexpected = 0
              WHEN missing_column THEN false
              ELSE evaluated = 0 OR CAST(evaluated - unexpected AS DOUBLE) / evaluated >= coalesce(mostly, 1.0) END AS success,
         CASE WHEN missing_column THEN 'missing column: ' || column_name
              WHEN kind = 'columns' AND len(missing_names) > 0 THEN 'missing: ' || array_to_string(missing_names, ', ')
              ELSE note END AS detail
  FROM measured
)
