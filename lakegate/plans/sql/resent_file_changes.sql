-- Cases added, removed, changed and unchanged by every re-sent file against the file it re-sends.
WITH {cleaned_rows},
pairs AS (
  SELECT r.archivo AS resend, o.archivo AS orig
  FROM report_files r JOIN report_files o ON o.file_id = r.replaces_file_id
),
content AS (
  SELECT archivo, id_caso,
         first(struct_pack(fecha_hecho, cantidad, conducta, modalidad, arma_medio, sexo, edad, estado_civil, lugar, barrio, codigo_barrio, codigo_comuna, latitud, longitud, sede_receptora, descripcion)
               ORDER BY fecha_hecho NULLS FIRST, cantidad NULLS FIRST, conducta NULLS FIRST, modalidad NULLS FIRST, arma_medio NULLS FIRST, sexo NULLS FIRST, edad NULLS FIRST, estado_civil NULLS FIRST, lugar NULLS FIRST, barrio NULLS FIRST, codigo_barrio NULLS FIRST, codigo_comuna NULLS FIRST, latitud NULLS FIRST, longitud NULLS FIRST, sede_receptora NULLS FIRST, descripcion NULLS FIRST) AS c
  FROM cleaned_rows WHERE id_caso IS NOT NULL GROUP BY archivo, id_caso
),
sides AS (
  SELECT p.resend, p.orig, c.id_caso, c.c AS new_c, NULL AS old_c FROM pairs p JOIN content c ON c.archivo = p.resend
  UNION ALL
  SELECT p.resend, p.orig, c.id_caso, NULL, c.c FROM pairs p JOIN content c ON c.archivo = p.orig
),
cases AS (
  SELECT resend, orig, id_caso, max(new_c) AS new_c, max(old_c) AS old_c FROM sides GROUP BY resend, orig, id_caso
)
SELECT p.resend AS archivo, p.orig AS replaces_archivo,
       count(c.old_c) AS original_cases, count(c.new_c) AS resent_cases,
       count(*) FILTER (WHERE c.old_c IS NULL AND c.new_c IS NOT NULL) AS added,
       count(*) FILTER (WHERE c.new_c IS NULL AND c.old_c IS NOT NULL) AS removed,
       count(*) FILTER (WHERE c.new_c IS NOT NULL AND c.old_c IS NOT NULL AND c.new_c IS DISTINCT FROM c.old_c) AS changed,
       count(*) FILTER (WHERE c.new_c IS NOT DISTINCT FROM c.old_c AND c.new_c IS NOT NULL) AS unchanged
FROM pairs p LEFT JOIN cases c ON c.resend = p.resend AND c.orig = p.orig
GROUP BY p.resend, p.orig
