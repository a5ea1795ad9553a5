-- Silver rows with their incident date: a valid leading 'YYYY-MM-DD' or 'DD/MM/YYYY' in fecha_hecho.
dated AS (
  SELECT *,
    coalesce(
      CASE WHEN regexp_matches(fecha_hecho, '^\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(fecha_hecho, 1, 10) AS DATE) END,
      CASE WHEN regexp_matches(fecha_hecho, '^\d{2}/\d{2}/\d{4}')
           THEN TRY_CAST(substr(fecha_hecho, 7, 4) || '-' || substr(fecha_hecho, 4, 2) || '-' || substr(fecha_hecho, 1, 2) AS DATE) END
    ) AS incident_date
  FROM silver
)
