-- The bronze suite reduced to one verdict row.
WITH input AS (SELECT 'all' AS g, * EXCLUDE (archivo) FROM extortion_reports),
rules AS (SELECT * FROM quality_rules WHERE suite = 'bronze_incidents'),
{rule_report}
SELECT 'bronze_incidents' AS suite, bool_and(success) AS success, count(*) AS rules,
       count(*) FILTER (WHERE NOT success) AS failed_rules,
       coalesce(list_sort(list(rule_id) FILTER (WHERE NOT success)), []::BIGINT[]) AS failed_ids
FROM report
