-- uses: silver_documents
SELECT *,
       total - iva AS base_sin_iva,
       base_sin_iva * signo AS base_neta,
       iva * signo AS iva_neto,
       if(grupo = 'Emitido', nit_receptor, nit_emisor) AS nit_tercero,
       if(grupo = 'Emitido', nombre_receptor, nombre_emisor) AS nombre_tercero
FROM silver_documents
LEFT JOIN categoria_documento USING (grupo, tipo_de_documento)
