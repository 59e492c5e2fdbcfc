SELECT forma_de_pago AS value, count(*) AS row_count
FROM bronze_rows
WHERE forma_de_pago NOT IN (SELECT codigo FROM forma_pago)
GROUP BY forma_de_pago
