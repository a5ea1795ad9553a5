-- Silver over the rows of files that no re-send replaces.
WITH kept AS (
  SELECT archivo FROM report_files
  WHERE file_id NOT IN (SELECT replaces_file_id FROM report_files WHERE replaces_file_id IS NOT NULL)
),
extortion_reports AS (
  SELECT * FROM extortion_reports WHERE archivo IN (SELECT archivo FROM kept)
),
{silver}
SELECT * FROM silver
