-- The landed rows as read back from their CSV files: empty cells read as NULL.
SELECT nullif(id_caso, '') AS id_caso, nullif(fecha_hecho, '') AS fecha_hecho, nullif(fecha_ingestion, '') AS fecha_ingestion,
       nullif(cantidad, '') AS cantidad, nullif(conducta, '') AS conducta, nullif(modalidad, '') AS modalidad,
       nullif(arma_medio, '') AS arma_medio, nullif(sexo, '') AS sexo, nullif(edad, '') AS edad,
       nullif(estado_civil, '') AS estado_civil, nullif(lugar, '') AS lugar, nullif(barrio, '') AS barrio,
       nullif(codigo_barrio, '') AS codigo_barrio, nullif(codigo_comuna, '') AS codigo_comuna, nullif(latitud, '') AS latitud,
       nullif(longitud, '') AS longitud, nullif(sede_receptora, '') AS sede_receptora, nullif(descripcion, '') AS descripcion,
       archivo
FROM extortion_reports
