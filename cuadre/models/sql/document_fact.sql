-- uses: commercial_documents
SELECT cufe_cude, fecha_emision, nit_tercero, categoria, tipo_de_documento, prefijo, folio, signo,
       base_sin_iva, base_neta, iva_neto, total * signo AS total_neto, forma_de_pago,
       if(categoria = 'venta' AND tipo_de_documento = 'Factura electrónica',
          ['1. Menos de 500 mil', '2. De 500 mil a 10 millones', '3. Más de 10 millones']
              [coalesce(1 + (base_sin_iva >= 500000)::INT + (base_sin_iva > 10000000)::INT, 3)],
          'No aplica') AS rango_factura
FROM commercial_documents
