-- uses: commercial_documents
SELECT cufe_cude, categoria, base_neta AS ventas_netas, 0 AS compras_netas, 0 AS pagos_prestadores,
       iva_neto AS iva_generado, 0 AS iva_descontable
FROM commercial_documents WHERE categoria = 'venta'
UNION ALL
SELECT cufe_cude, categoria, 0, base_neta, 0, 0, iva_neto
FROM commercial_documents WHERE categoria = 'compra'
UNION ALL
SELECT cufe_cude, categoria, 0, 0, base_neta, 0, 0
FROM commercial_documents WHERE categoria = 'pago_prestadores'
