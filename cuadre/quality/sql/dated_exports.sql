SELECT *,
       if(regexp_full_match(fecha_emision, '\d\d?-\d\d?-\d{4}'),
          try_strptime(fecha_emision, '%d-%m-%Y')::DATE, NULL) AS issued
FROM export_rows
