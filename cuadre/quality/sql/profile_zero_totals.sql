SELECT count(*) AS zero_totals
FROM export_rows
WHERE total = 0 AND tipo_de_documento IS DISTINCT FROM 'Application response'
