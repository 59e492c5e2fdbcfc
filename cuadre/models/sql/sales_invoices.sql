-- uses: silver_classified
SELECT nit_tercero AS nit, periodo, fecha_emision, base_neta
FROM silver_classified
WHERE categoria = 'venta' AND tipo_de_documento = 'Factura electrónica' AND nit_tercero IS NOT NULL
