-- uses: typed_rows
SELECT * EXCLUDE (in_bronze, survives)
FROM typed_rows
WHERE survives
QUALIFY row_number() OVER (PARTITION BY cufe_cude
                           ORDER BY _fecha_carga DESC, _archivo_origen DESC, in_bronze) = 1
