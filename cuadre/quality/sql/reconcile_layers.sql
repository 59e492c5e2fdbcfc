-- uses: type_documents
SELECT periodo,
       CASE WHEN copy_no > 1 THEN 'repeat'
            WHEN age > 1 THEN 'superseded'
            WHEN categoria IN ('venta', 'compra', 'pago_prestadores') THEN 'commercial'
            WHEN categoria = 'nomina' THEN 'payroll'
            WHEN categoria IS NULL THEN 'unclassified'
            ELSE 'event' END AS fate,
       count(*) AS row_count, count(*) - count(total) AS null_totals, coalesce(sum(total), 0) AS total
FROM (SELECT *,
             row_number() OVER (PARTITION BY cufe_cude, _fecha_carga, _archivo_origen) AS copy_no,
             rank() OVER (PARTITION BY cufe_cude ORDER BY _fecha_carga DESC, _archivo_origen DESC)
                 AS age
      FROM type_documents)
LEFT JOIN categoria_documento USING (grupo, tipo_de_documento)
GROUP BY 1, 2
