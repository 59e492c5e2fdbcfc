-- uses: silver_documents
SELECT nit_emisor, tipo_de_documento, prefijo, folio, count(*) AS documents,
       min(cufe_cude) AS first_id, max(cufe_cude) AS last_id,
       min(fecha_emision) AS first_date, max(fecha_emision) AS last_date,
       count(DISTINCT total) AS different_totals
FROM silver_documents
WHERE nit_emisor IS NOT NULL AND folio IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
