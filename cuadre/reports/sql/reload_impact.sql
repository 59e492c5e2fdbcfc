-- uses: silver_documents, reloaded_documents
SELECT cufe_cude,
       CASE WHEN b.periodo IS NULL THEN 'added' WHEN a.periodo IS NULL THEN 'erased' ELSE 'changed' END
           AS change,
       b.fecha_emision AS fecha_before, a.fecha_emision AS fecha_after,
       b.total AS total_before, a.total AS total_after
FROM silver_documents b
FULL JOIN reloaded_documents a USING (cufe_cude)
WHERE (b.fecha_emision, b.tipo_de_documento, b.grupo, b.estado, b.total, b.iva)
      IS DISTINCT FROM (a.fecha_emision, a.tipo_de_documento, a.grupo, a.estado, a.total, a.iva)
