-- The bronze suite per landed file.
WITH input AS (SELECT archivo AS g, * EXCLUDE (archivo) FROM extortion_reports),
rules AS (SELECT * FROM quality_rules WHERE suite = 'bronze_incidents'),
{rule_report}
SELECT g AS archivo, rule_id, evaluated, unexpected, unparseable, success FROM report
