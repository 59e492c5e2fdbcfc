-- uses: monthly_balance
SELECT m.periodo, m.ingresos_ventas, m.resultado,
       sum(m.ingresos_ventas) OVER this_year AS ventas_ytd,
       sum(m.resultado) OVER this_year AS resultado_ytd,
       sum(m.resultado) OVER (ORDER BY m.periodo RANGE INTERVAL 11 MONTH PRECEDING) AS resultado_12m,
       m.resultado / nullif(m.ingresos_ventas, 0) AS margin,
       (m.ingresos_ventas - p.ingresos_ventas) / nullif(abs(p.ingresos_ventas), 0) AS growth_month,
       (m.ingresos_ventas - y.ingresos_ventas) / nullif(abs(y.ingresos_ventas), 0) AS growth_year
FROM monthly_balance m
LEFT JOIN monthly_balance p ON p.periodo = m.periodo - INTERVAL 1 MONTH
LEFT JOIN monthly_balance y ON y.periodo = m.periodo - INTERVAL 1 YEAR
WINDOW this_year AS (PARTITION BY year(m.periodo) ORDER BY m.periodo)
