-- uses: both_sides_of_reload
WITH balances AS (
    SELECT side, periodo,
           coalesce(sum(signo * (total - iva)) FILTER (categoria = 'venta'), 0) AS ingresos_ventas,
           coalesce(sum(signo * (total - iva)) FILTER (categoria = 'compra'), 0) AS compras,
           coalesce(sum(signo * (total - iva)) FILTER (categoria = 'pago_prestadores'), 0)
               AS prestadores,
           coalesce(sum(total) FILTER (categoria = 'nomina'), 0) AS nomina,
           compras + prestadores + nomina AS gastos_totales,
           ingresos_ventas - gastos_totales AS resultado,
           [ingresos_ventas, compras, prestadores, nomina] AS amounts
    FROM both_sides_of_reload
    WHERE categoria IN ('venta', 'compra', 'pago_prestadores', 'nomina')
    GROUP BY side, periodo)
SELECT coalesce(a.periodo, b.periodo) AS periodo, a.* EXCLUDE (side, periodo, amounts),
       b.resultado AS resultado_before,
       CASE WHEN b.side IS NULL THEN 'added' WHEN a.side IS NULL THEN 'removed'
            WHEN a.amounts = b.amounts THEN 'same' ELSE 'changed' END AS change
FROM (FROM balances WHERE side = 'before') b
FULL JOIN (FROM balances WHERE side = 'after') a ON a.periodo = b.periodo
