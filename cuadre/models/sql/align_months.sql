-- uses: balance_entries
SELECT periodo,
       coalesce(sum(amount) FILTER (categoria = 'venta'), 0) AS ingresos_ventas,
       coalesce(sum(amount) FILTER (categoria = 'compra'), 0) AS compras,
       coalesce(sum(amount) FILTER (categoria = 'pago_prestadores'), 0) AS prestadores,
       coalesce(sum(amount) FILTER (categoria = 'nomina'), 0) AS nomina
FROM balance_entries
GROUP BY periodo
