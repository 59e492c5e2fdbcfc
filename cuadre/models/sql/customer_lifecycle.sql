-- uses: enrich_star
SELECT cufe_cude, if(periodo = primer_mes_compra, 'Nuevo', 'Recurrente') AS tipo_cliente_mes,
       ultimo_mes_compra, meses_sin_comprar, estado_cliente
FROM enrich_star WHERE categoria = 'venta'
UNION ALL
SELECT cufe_cude, 'No aplica', NULL, NULL, 'No aplica'
FROM enrich_star WHERE categoria <> 'venta'
