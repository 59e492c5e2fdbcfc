-- uses: calendar_bounds, month_names
SELECT fecha, year(fecha)::INT AS anio, quarter(fecha)::INT AS trimestre, mes,
       strftime(fecha, '%Y-%m') AS anio_mes, make_date(year(fecha), mes, 1) AS periodo, nombre_mes,
       ['domingo', 'lunes', 'martes', 'miércoles', 'jueves', 'viernes', 'sábado']
           [dayofweek(fecha) + 1] AS dia_semana,
       isodow(fecha) >= 6 AS es_fin_de_semana
FROM (SELECT inicio + unnest(range(fin - inicio + 1))::INT AS fecha FROM calendar_bounds)
JOIN month_names ON mes = month(fecha)
