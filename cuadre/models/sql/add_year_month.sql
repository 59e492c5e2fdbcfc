SELECT *,
       split_part(fecha_emision, '-', 3)::INT AS anio,
       split_part(fecha_emision, '-', 2)::INT AS mes
FROM landing_rows
