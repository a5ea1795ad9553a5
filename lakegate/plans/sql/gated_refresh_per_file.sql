-- Per landed file: the bronze suite's verdict, the file's rows and the failing rules.
WITH input AS (SELECT archivo AS g, * EXCLUDE (archivo) FROM extortion_reports),
rules AS (SELECT * FROM quality_rules WHERE suite = 'bronze_incidents'),
{rule_report}
SELECT r.g AS archivo, bool_and(r.success) AS passed, max(gr.n) AS rows,
       coalesce(list_sort(list(r.rule_id) FILTER (WHERE NOT r.success)), []::BIGINT[]) AS failed_ids
FROM report r JOIN groups gr ON gr.g = r.g
GROUP BY r.g
