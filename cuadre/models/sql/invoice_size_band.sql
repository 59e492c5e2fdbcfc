-- uses: document_fact
SELECT cufe_cude, base_sin_iva, rango_factura FROM document_fact
