SELECT tipo_de_documento, count(*) AS row_count
FROM export_rows
WHERE prefijo IS NULL AND tipo_de_documento IS NOT NULL
GROUP BY tipo_de_documento
