-- uses: document_report
SELECT periodo, categoria, forma_pago, rango_factura, count(*) AS documents,
       count(DISTINCT nit_tercero) AS counterparties,
       coalesce(sum(ventas_netas), 0) AS ventas_netas,
       coalesce(sum(compras_netas), 0) AS compras_netas,
       coalesce(sum(pagos_prestadores), 0) AS pagos_prestadores,
       coalesce(sum(iva_generado), 0) AS iva_generado,
       coalesce(sum(iva_descontable), 0) AS iva_descontable
FROM document_report
GROUP BY CUBE (periodo, categoria, forma_pago, rango_factura)
HAVING count(*) > 0
