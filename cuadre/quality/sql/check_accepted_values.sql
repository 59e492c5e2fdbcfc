SELECT grupo AS value, count(*) AS row_count
FROM bronze_rows
WHERE grupo NOT IN ('Emitido', 'Recibido')
GROUP BY grupo
