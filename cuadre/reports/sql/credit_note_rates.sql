-- uses: silver_classified
SELECT categoria, nit_tercero, count(*) FILTER (signo = 1) AS invoices,
       count(*) FILTER (signo = -1) AS credit_notes,
       coalesce(sum(base_sin_iva) FILTER (signo = 1), 0) AS invoiced,
       coalesce(sum(base_sin_iva) FILTER (signo = -1), 0) AS credited,
       credited / nullif(invoiced, 0) AS credit_rate,
       first(signo ORDER BY fecha_emision, signo DESC) = -1 AS credited_first
FROM silver_classified
WHERE categoria IN ('venta', 'compra') AND nit_tercero IS NOT NULL AND signo IN (1, -1)
GROUP BY categoria, nit_tercero
HAVING credit_notes > 0
