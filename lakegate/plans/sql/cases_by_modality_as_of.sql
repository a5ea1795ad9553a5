-- The state of every case on every month's last day, looked up date by date.
WITH versions AS (SELECT * FROM {query:case_history_versions}),
days AS (
  SELECT CAST(last_day(m) AS DATE) AS as_of
  FROM (SELECT unnest(generate_series(date_trunc('month', min(landed_at)), date_trunc('month', max(landed_at)), INTERVAL 1 MONTH)) AS m FROM report_files)
),
states AS (
  SELECT as_of, id_caso, max_by(struct_pack(modalidad), version).modalidad AS modalidad
  FROM days JOIN versions ON CAST(valid_from AS DATE) <= as_of GROUP BY ALL
)
SELECT s.as_of, s.modalidad, count(*) AS cases, count(*) FILTER (WHERE v.modalidad IS DISTINCT FROM s.modalidad) AS later_changed
FROM states s JOIN versions v ON v.id_caso = s.id_caso AND v.is_current GROUP BY ALL
