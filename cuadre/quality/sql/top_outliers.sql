-- uses: profile_outliers
SELECT row_number() OVER (ORDER BY total DESC, cufe_cude NULLS FIRST, archivo, fila)::INT AS place,
       archivo, fila, cufe_cude, tipo_de_documento, grupo, fecha_emision, nombre_emisor,
       nombre_receptor, total, fence
FROM export_rows
JOIN profile_outliers ON total > fence
QUALIFY place <= 5
