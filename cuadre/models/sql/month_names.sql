SELECT unnest(range(1, 13))::INT AS mes,
       unnest(['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto',
               'septiembre', 'octubre', 'noviembre', 'diciembre']) AS nombre_mes
