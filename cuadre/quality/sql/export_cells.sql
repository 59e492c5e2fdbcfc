SELECT *
FROM (SELECT tipo_de_documento AS kind, COLUMNS(* EXCLUDE (archivo, fila, cargado_en))::VARCHAR
      FROM export_rows)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (kind))))
