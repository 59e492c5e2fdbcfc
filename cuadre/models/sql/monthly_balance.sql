-- uses: align_months, month_names
SELECT * EXCLUDE (mes), strftime(periodo, '%Y-%m') AS anio_mes,
       compras + prestadores + nomina AS gastos_totales,
       ingresos_ventas - gastos_totales AS resultado
FROM align_months
JOIN month_names ON mes = month(periodo)
