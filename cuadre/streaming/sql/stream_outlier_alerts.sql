-- uses: typed_rows, silver_documents
SELECT DISTINCT cufe_cude, arrived.total, fence::DOUBLE AS fence,
       loaded.periodo IS NOT NULL AS known, loaded.total AS previous_total
FROM typed_rows arrived
JOIN (SELECT 4 * quantile_cont(total::DECIMAL(32, 11), 0.75)
             - 3 * quantile_cont(total::DECIMAL(32, 11), 0.25) AS fence
      FROM silver_documents
      WHERE tipo_de_documento = 'Factura electrónica') ON arrived.total > fence
LEFT JOIN silver_documents loaded USING (cufe_cude)
WHERE NOT in_bronze
