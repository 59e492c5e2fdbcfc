-- uses: incoming_rows
-- Every stored and every incoming row, typed. "survives" marks the rows that a reload leaves.
SELECT * EXCLUDE (timbre, in_carbono, in_combustibles, ic_datos, icl, inpp, ibua, icui) REPLACE (
           strptime(fecha_emision, '%d-%m-%Y')::DATE AS fecha_emision,
           if(regexp_full_match(fecha_recepcion, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'),
              try_strptime(fecha_recepcion, '%Y-%m-%dT%H:%M:%S'), NULL) AS fecha_recepcion,
           iva::VARCHAR::DECIMAL(38, 9) AS iva,
           ica::VARCHAR::DECIMAL(38, 9) AS ica,
           ic::VARCHAR::DECIMAL(38, 9) AS ic,
           inc::VARCHAR::DECIMAL(38, 9) AS inc,
           inc_bolsas::VARCHAR::DECIMAL(38, 9) AS inc_bolsas,
           rete_iva::VARCHAR::DECIMAL(38, 9) AS rete_iva,
           rete_renta::VARCHAR::DECIMAL(38, 9) AS rete_renta,
           rete_ica::VARCHAR::DECIMAL(38, 9) AS rete_ica,
           total::VARCHAR::DECIMAL(38, 9) AS total),
       NOT in_bronze OR periodo NOT IN (SELECT periodo FROM incoming_rows) AS survives
FROM (SELECT *, true AS in_bronze FROM bronze_rows
      UNION ALL BY NAME
      SELECT *, false AS in_bronze FROM incoming_rows)
