-- Days from incident to ingestion per modality.
WITH {silver}, {dated},
lags AS (
  SELECT modalidad,
         coalesce(
           CASE WHEN regexp_matches(fecha_ingestion, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(fecha_ingestion AS DATE) END,
           CASE WHEN regexp_matches(fecha_ingestion, '^\d{8}$')
                THEN TRY_CAST(substr(fecha_ingestion, 1, 4) || '-' || substr(fecha_ingestion, 5, 2) || '-' || substr(fecha_ingestion, 7, 2) AS DATE) END
         ) - incident_date AS lag
  FROM dated WHERE modalidad IS NOT NULL
)
SELECT modalidad, count(*) AS rows, avg(lag) AS mean_lag_days, avg(CASE WHEN lag > 60 THEN 1.0 ELSE 0.0 END) AS late_share
FROM lags WHERE lag IS NOT NULL GROUP BY modalidad
