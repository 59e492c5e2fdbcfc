-- uses: enrich_star, document_fact, concept_measures, customer_lifecycle, decode_payment_terms
SELECT star.* EXCLUDE (variantes_nombre, es_cliente, es_proveedor, es_prestador, primer_mes_compra,
                       ultimo_mes_compra, meses_con_compras, meses_sin_comprar, estado_cliente),
       tipo_de_documento, prefijo, folio, base_neta, iva_neto, total_neto,
       measures.* EXCLUDE (cufe_cude, categoria), lifecycle.* EXCLUDE (cufe_cude),
       terms.forma_pago, rango_factura
FROM enrich_star star
JOIN document_fact USING (cufe_cude)
JOIN concept_measures measures USING (cufe_cude)
JOIN customer_lifecycle lifecycle USING (cufe_cude)
JOIN decode_payment_terms terms USING (cufe_cude)
