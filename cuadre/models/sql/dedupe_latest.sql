SELECT *
FROM bronze_rows
QUALIFY row_number() OVER (PARTITION BY cufe_cude ORDER BY _fecha_carga DESC, _archivo_origen DESC) = 1
