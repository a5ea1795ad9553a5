-- Silver with duplicate removal after cleaning: distinct cleaned, non-empty rows.
WITH {cleaned_rows}
SELECT DISTINCT * EXCLUDE (archivo) FROM cleaned_rows
WHERE coalesce(id_caso, fecha_hecho, fecha_ingestion, cantidad, conducta, modalidad, arma_medio, sexo, edad,
               estado_civil, lugar, barrio, codigo_barrio, codigo_comuna, latitud, longitud, sede_receptora,
               descripcion) IS NOT NULL
