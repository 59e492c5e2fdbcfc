SELECT * EXCLUDE (archivo, fila, cargado_en),
       archivo AS _archivo_origen,
       strftime(make_timestamp(epoch_us(cargado_en)), '%Y-%m-%dT%H:%M:%S+00:00') AS _fecha_carga
FROM export_rows
