-- Declared against actual rows of every manifest file.
WITH actual AS (SELECT archivo, count(*) AS n FROM extortion_reports GROUP BY archivo)
SELECT f.file_id, f.archivo, f.declared_rows, coalesce(a.n, 0) AS actual_rows,
       CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
            WHEN f.declared_rows = coalesce(a.n, 0) THEN 'match' ELSE 'mismatch' END AS status,
       coalesce(a.n, 0) - f.declared_rows AS difference
FROM report_files f LEFT JOIN actual a ON a.archivo = f.archivo
