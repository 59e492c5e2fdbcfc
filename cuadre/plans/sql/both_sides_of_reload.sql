-- uses: silver_documents, reloaded_documents
SELECT *
FROM (SELECT *, 'before' AS side FROM silver_documents
      UNION ALL BY NAME
      SELECT *, 'after' AS side FROM reloaded_documents)
LEFT JOIN categoria_documento USING (grupo, tipo_de_documento)
