-- Trimmed, token-nulled bronze rows that keep at least one value.
WITH {cleaned_rows}
SELECT * EXCLUDE (archivo) FROM cleaned_rows
WHERE NOT (id_caso IS NULL AND fecha_hecho IS NULL AND fecha_ingestion IS NULL AND cantidad IS NULL AND conducta IS NULL AND modalidad IS NULL AND arma_medio IS NULL AND sexo IS NULL AND edad IS NULL AND estado_civil IS NULL AND lugar IS NULL AND barrio IS NULL AND codigo_barrio IS NULL AND codigo_comuna IS NULL AND latitud IS NULL AND longitud IS NULL AND sede_receptora IS NULL AND descripcion IS NULL)
