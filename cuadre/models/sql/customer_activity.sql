-- uses: sales_invoices
SELECT nit, count(*) AS invoices, min(periodo) AS primer_mes_compra,
       max(periodo) AS ultimo_mes_compra, count(DISTINCT periodo) AS meses_con_compras
FROM sales_invoices
GROUP BY nit
