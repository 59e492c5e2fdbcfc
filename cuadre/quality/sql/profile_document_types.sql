SELECT tipo_de_documento, count(total) AS row_count,
       coalesce(sum(total::VARCHAR::DECIMAL(38, 9)), 0) AS total
FROM export_rows
WHERE tipo_de_documento IS NOT NULL
GROUP BY tipo_de_documento
