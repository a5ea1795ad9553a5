-- Every report row cleaned cell by cell (trim U+0020, tokens to NULL), keeping archivo.
cleaned_rows AS (
  SELECT
    CASE WHEN trim(id_caso, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(id_caso, ' ') END AS id_caso,
    CASE WHEN trim(fecha_hecho, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(fecha_hecho, ' ') END AS fecha_hecho,
    CASE WHEN trim(fecha_ingestion, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(fecha_ingestion, ' ') END AS fecha_ingestion,
    CASE WHEN trim(cantidad, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(cantidad, ' ') END AS cantidad,
    CASE WHEN trim(conducta, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(conducta, ' ') END AS conducta,
    CASE WHEN trim(modalidad, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(modalidad, ' ') END AS modalidad,
    CASE WHEN trim(arma_medio, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(arma_medio, ' ') END AS arma_medio,
    CASE WHEN trim(sexo, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(sexo, ' ') END AS sexo,
    CASE WHEN trim(edad, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(edad, ' ') END AS edad,
    CASE WHEN trim(estado_civil, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(estado_civil, ' ') END AS estado_civil,
    CASE WHEN trim(lugar, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(lugar, ' ') END AS lugar,
    CASE WHEN trim(barrio, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(barrio, ' ') END AS barrio,
    CASE WHEN trim(codigo_barrio, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(codigo_barrio, ' ') END AS codigo_barrio,
    CASE WHEN trim(codigo_comuna, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(codigo_comuna, ' ') END AS codigo_comuna,
    CASE WHEN trim(latitud, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(latitud, ' ') END AS latitud,
    CASE WHEN trim(longitud, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(longitud, ' ') END AS longitud,
    CASE WHEN trim(sede_receptora, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(sede_receptora, ' ') END AS sede_receptora,
    CASE WHEN trim(descripcion, ' ') IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE trim(descripcion, ' ') END AS descripcion,
    archivo
  FROM extortion_reports
)
