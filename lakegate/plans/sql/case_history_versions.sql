-- Version history of every case: a version starts where the content differs from the previous row.
WITH {cleaned_rows},
keyed AS (
  SELECT DISTINCT c.* EXCLUDE (fecha_ingestion), f.landed_at, f.file_id
  FROM cleaned_rows c JOIN report_files f ON f.archivo = c.archivo WHERE c.id_caso IS NOT NULL
),
ordered AS (
  SELECT *,
    row_number() OVER w AS pos,
    lag(struct_pack(fecha_hecho, cantidad, conducta, modalidad, arma_medio, sexo, edad, estado_civil, lugar, barrio,
                    codigo_barrio, codigo_comuna, latitud, longitud, sede_receptora, descripcion)) OVER w AS prev,
    struct_pack(fecha_hecho, cantidad, conducta, modalidad, arma_medio, sexo, edad, estado_civil, lugar, barrio,
                codigo_barrio, codigo_comuna, latitud, longitud, sede_receptora, descripcion) AS content
  FROM keyed
  WINDOW w AS (PARTITION BY id_caso ORDER BY landed_at, file_id, fecha_hecho NULLS FIRST, cantidad NULLS FIRST,
               conducta NULLS FIRST, modalidad NULLS FIRST, arma_medio NULLS FIRST, sexo NULLS FIRST, edad NULLS FIRST,
               estado_civil NULLS FIRST, lugar NULLS FIRST, barrio NULLS FIRST, codigo_barrio NULLS FIRST,
               codigo_comuna NULLS FIRST, latitud NULLS FIRST, longitud NULLS FIRST, sede_receptora NULLS FIRST,
               descripcion NULLS FIRST)
),
starts AS (
  SELECT * FROM ordered WHERE prev IS NULL OR prev IS DISTINCT FROM content
),
versions AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id_caso ORDER BY pos) AS INTEGER) AS version,
         lead(landed_at) OVER (PARTITION BY id_caso ORDER BY pos) AS valid_to
  FROM starts
)
SELECT id_caso, version, landed_at AS valid_from, valid_to, valid_to IS NULL AS is_current, archivo, modalidad, edad, codigo_barrio
FROM versions
