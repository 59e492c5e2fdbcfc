-- uses: commercial_documents, month_names, counterparty_dimension
SELECT cufe_cude, fecha_emision, periodo, strftime(periodo, '%Y-%m') AS anio_mes, nombre_mes,
       categoria, etiqueta AS categoria_nombre, tipo_flujo, orden AS categoria_orden,
       nit_tercero, party.nombre AS tercero, party.* EXCLUDE (nit, nombre)
FROM commercial_documents
JOIN month_names ON mes = month(periodo)
LEFT JOIN categoria_etiqueta USING (categoria)
LEFT JOIN counterparty_dimension party ON nit = nit_tercero
