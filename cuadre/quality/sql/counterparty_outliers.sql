-- uses: silver_classified
WITH invoice_rows AS (
    SELECT cufe_cude, categoria, nit_tercero, fecha_emision, total
    FROM silver_classified
    WHERE tipo_de_documento = 'Factura electrónica' AND categoria IN ('venta', 'compra')
      AND total IS NOT NULL)
SELECT invoice_rows.*, invoices, q[2]::DOUBLE AS median_total, (4 * q[3] - 3 * q[1])::DOUBLE AS fence
FROM invoice_rows
JOIN (SELECT categoria, nit_tercero, count(*) AS invoices,
             quantile_cont(total::DECIMAL(32, 11), [0.25, 0.5, 0.75]) AS q
      FROM invoice_rows
      GROUP BY ALL) USING (categoria, nit_tercero)
WHERE invoices >= 8 AND total > 4 * q[3] - 3 * q[1]
