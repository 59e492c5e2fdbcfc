-- uses: add_year_month
SELECT * EXCLUDE (anio, mes), make_date(anio, mes, 1) AS periodo
FROM add_year_month
