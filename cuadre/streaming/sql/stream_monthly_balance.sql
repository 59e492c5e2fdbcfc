-- uses: monthly_balance, balance_entries
SELECT * EXCLUDE (anio_mes, nombre_mes)
FROM monthly_balance
JOIN (SELECT periodo, count(*) AS documents FROM balance_entries GROUP BY periodo) USING (periodo)
