-- Bronze cells equal to a missing-value token become NULL; no trimming first.
SELECT
  CASE WHEN id_caso IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE id_caso END AS id_caso,
  CASE WHEN fecha_hecho IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE fecha_hecho END AS fecha_hecho,
  CASE WHEN fecha_ingestion IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE fecha_ingestion END AS fecha_ingestion,
  CASE WHEN cantidad IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE cantidad END AS cantidad,
  CASE WHEN conducta IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE conducta END AS conducta,
  CASE WHEN modalidad IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE modalidad END AS modalidad,
  CASE WHEN arma_medio IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE arma_medio END AS arma_medio,
  CASE WHEN sexo IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE sexo END AS sexo,
  CASE WHEN edad IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE edad END AS edad,
  CASE WHEN estado_civil IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE estado_civil END AS estado_civil,
  CASE WHEN lugar IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE lugar END AS lugar,
  CASE WHEN barrio IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE barrio END AS barrio,
  CASE WHEN codigo_barrio IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE codigo_barrio END AS codigo_barrio,
  CASE WHEN codigo_comuna IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE codigo_comuna END AS codigo_comuna,
  CASE WHEN latitud IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE latitud END AS latitud,
  CASE WHEN longitud IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE longitud END AS longitud,
  CASE WHEN sede_receptora IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE sede_receptora END AS sede_receptora,
  CASE WHEN descripcion IN ('SIN DATO', 'Sin dato', 'NA', 'N/A', 'NULL', '') THEN NULL ELSE descripcion END AS descripcion
FROM extortion_reports
