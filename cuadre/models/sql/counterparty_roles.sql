-- uses: commercial_documents
SELECT nit, 'venta' IN roles AS es_cliente, 'compra' IN roles AS es_proveedor,
       'pago_prestadores' IN roles AS es_prestador
FROM (SELECT nit_tercero AS nit, list(DISTINCT categoria) AS roles
      FROM commercial_documents
      WHERE nit_tercero IS NOT NULL
      GROUP BY ALL)
