-- The bronze suite's between rules.
WITH input AS (SELECT 'all' AS g, * EXCLUDE (archivo) FROM extortion_reports),
rules AS (SELECT * FROM quality_rules WHERE suite = 'bronze_incidents' AND kind = 'between'),
{rule_report}
SELECT rule_id, kind, column_name, evaluated, unexpected, unparseable, mostly, success, detail FROM report
