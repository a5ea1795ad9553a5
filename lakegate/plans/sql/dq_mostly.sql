-- The bronze suite's column rules with a tolerated share of bad cells.
WITH input AS (SELECT 'all' AS g, * EXCLUDE (archivo) FROM extortion_reports),
rules AS (SELECT * FROM quality_rules WHERE suite = 'bronze_incidents'
          AND kind IN ('not_null', 'between', 'in_set', 'regex') AND coalesce(mostly, 1.0) < 1),
{rule_report}
SELECT rule_id, kind, column_name, evaluated, unexpected, unparseable, mostly, success, detail FROM report
