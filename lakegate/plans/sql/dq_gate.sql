-- The gate's verdict for every landed file.
WITH input AS (SELECT archivo AS g, * EXCLUDE (archivo) FROM extortion_reports),
rules AS (SELECT * FROM quality_rules WHERE suite = 'bronze_incidents'),
{rule_report}
SELECT g AS archivo, bool_and(success) AS passed,
       coalesce(list_sort(list(rule_id) FILTER (WHERE NOT success)), []::BIGINT[]) AS failed_ids
FROM report GROUP BY g
