-- uses: document_report
SELECT *, ventas_netas / nullif(sum(ventas_netas) OVER (PARTITION BY periodo), 0) AS share
FROM (SELECT periodo, tipo_cliente_mes, count(DISTINCT nit_tercero) AS customers,
             count(*) AS documents, coalesce(sum(base_neta), 0) AS ventas_netas
      FROM document_report
      WHERE categoria = 'venta'
      GROUP BY ALL)
