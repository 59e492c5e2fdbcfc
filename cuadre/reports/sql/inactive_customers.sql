-- uses: customer_recency, canonical_name
WITH rhythm AS (
    SELECT nit, median(gap) AS median_gap_days
    FROM (SELECT nit, fecha_emision - lag(fecha_emision) OVER (PARTITION BY nit ORDER BY fecha_emision)
                     AS gap
          FROM (SELECT DISTINCT nit, fecha_emision FROM sales_invoices))
    GROUP BY nit)
SELECT nit, nombre, ultimo_mes_compra, meses_sin_comprar, invoices,
       coalesce(sum(base_neta), 0) AS ventas_netas,
       coalesce(sum(base_neta) FILTER (date_diff('month', periodo, ultimo_mes_compra) BETWEEN 0 AND 11),
                0) AS ventas_last_year,
       median_gap_days
FROM customer_recency
JOIN canonical_name USING (nit)
JOIN rhythm USING (nit)
JOIN silver_classified ON nit_tercero = nit AND categoria = 'venta'
WHERE estado_cliente = 'Inactivo'
GROUP BY ALL
