-- Rows and cells showing mis-decoded text per manifest file.
WITH cells AS (
  SELECT * FROM (SELECT row_number() OVER () AS rid, * FROM extortion_reports)
  UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (rid, archivo))))
),
hits AS (
  SELECT archivo, rid, count(*) AS n FROM cells WHERE regexp_matches(value, 'Ã[\x{80}-\x{BF}]') GROUP BY archivo, rid
),
per_file AS (SELECT archivo, count(*) AS affected_rows, sum(n) AS affected_cells FROM hits GROUP BY archivo)
SELECT f.file_id, f.archivo, f.encoding, coalesce(p.affected_rows, 0) AS affected_rows,
       CAST(coalesce(p.affected_cells, 0) AS BIGINT) AS affected_cells, coalesce(p.affected_rows, 0) > 0 AS suspect
FROM report_files f LEFT JOIN per_file p USING (archivo)
