-- One row per case number: from its most recently landed file, the smallest cleaned row.
WITH {cleaned_rows},
keyed AS (
  SELECT c.*, f.landed_at, f.file_id FROM cleaned_rows c JOIN report_files f ON f.archivo = c.archivo
  WHERE c.id_caso IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id_caso
    ORDER BY landed_at DESC, file_id DESC, fecha_hecho ASC NULLS FIRST, fecha_ingestion ASC NULLS FIRST,
             cantidad ASC NULLS FIRST, conducta ASC NULLS FIRST, modalidad ASC NULLS FIRST, arma_medio ASC NULLS FIRST,
             sexo ASC NULLS FIRST, edad ASC NULLS FIRST, estado_civil ASC NULLS FIRST, lugar ASC NULLS FIRST,
             barrio ASC NULLS FIRST, codigo_barrio ASC NULLS FIRST, codigo_comuna ASC NULLS FIRST, latitud ASC NULLS FIRST,
             longitud ASC NULLS FIRST, sede_receptora ASC NULLS FIRST, descripcion ASC NULLS FIRST) AS rn
  FROM keyed
)
SELECT * EXCLUDE (rn, file_id) FROM ranked WHERE rn = 1
