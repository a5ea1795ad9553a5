-- Every bronze cell stripped of outer U+0020 spaces.
SELECT
  trim(id_caso, ' ') AS id_caso,
  trim(fecha_hecho, ' ') AS fecha_hecho,
  trim(fecha_ingestion, ' ') AS fecha_ingestion,
  trim(cantidad, ' ') AS cantidad,
  trim(conducta, ' ') AS conducta,
  trim(modalidad, ' ') AS modalidad,
  trim(arma_medio, ' ') AS arma_medio,
  trim(sexo, ' ') AS sexo,
  trim(edad, ' ') AS edad,
  trim(estado_civil, ' ') AS estado_civil,
  trim(lugar, ' ') AS lugar,
  trim(barrio, ' ') AS barrio,
  trim(codigo_barrio, ' ') AS codigo_barrio,
  trim(codigo_comuna, ' ') AS codigo_comuna,
  trim(latitud, ' ') AS latitud,
  trim(longitud, ' ') AS longitud,
  trim(sede_receptora, ' ') AS sede_receptora,
  trim(descripcion, ' ') AS descripcion
FROM extortion_reports
