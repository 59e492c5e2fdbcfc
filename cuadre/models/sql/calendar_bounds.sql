-- uses: silver_documents
SELECT make_date(min(year(fecha_emision)), 1, 1) AS inicio,
       make_date(max(year(fecha_emision)), 12, 31) AS fin
FROM silver_documents
