-- Rows kept by each stage, deduplicating before versus after cleaning.
WITH {silver}
SELECT (SELECT count(*) FROM extortion_reports) AS bronze_rows,
       (SELECT count(*) FROM raw_distinct) AS distinct_raw,
       (SELECT count(*) FROM silver) AS silver_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM silver)) AS silver_rows_dedup_after
