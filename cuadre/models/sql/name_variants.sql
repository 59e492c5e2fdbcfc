-- uses: commercial_documents
SELECT nit_tercero AS nit, nombre_tercero AS nombre, count(*) AS documents
FROM commercial_documents
WHERE nit_tercero IS NOT NULL
GROUP BY ALL
