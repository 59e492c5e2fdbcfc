-- uses: type_documents
SELECT i.cufe_cude, i.nit_emisor, i.nit_receptor, i.fecha_recepcion AS received_at,
       count(e.cufe_cude) > 0 AS acknowledged, min(e.fecha_recepcion) AS acknowledged_at
FROM type_documents i
LEFT JOIN (FROM type_documents
           WHERE grupo = 'Recibido' AND tipo_de_documento = 'Application response') e
       ON e.nit_emisor = i.nit_receptor AND e.nit_receptor = i.nit_emisor
      AND e.fecha_recepcion BETWEEN i.fecha_recepcion AND i.fecha_recepcion + INTERVAL 72 HOUR
WHERE i.grupo = 'Emitido' AND i.tipo_de_documento = 'Factura electrónica'
  AND i.forma_de_pago = '2' AND i.fecha_recepcion IS NOT NULL
GROUP BY ALL
