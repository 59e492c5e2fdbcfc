SELECT 'unique' AS check_name, 'cufe_cude' AS column_name, cufe_cude AS value, count(*) AS row_count
FROM landing_rows GROUP BY cufe_cude HAVING count(*) > 1
UNION ALL
SELECT 'not_null', name, NULL, missing
FROM (SELECT count(*) - count(COLUMNS('^(total|iva|tipo_de_documento|grupo|nit_.*)$'))
      FROM landing_rows)
UNPIVOT (missing FOR name IN (COLUMNS(*)))
WHERE missing > 0
UNION ALL
SELECT 'accepted_values', 'grupo', grupo, count(*)
FROM landing_rows WHERE grupo NOT IN ('Emitido', 'Recibido') GROUP BY grupo
UNION ALL
SELECT 'relationships', 'forma_de_pago', forma_de_pago, count(*)
FROM landing_rows WHERE forma_de_pago NOT IN (SELECT codigo FROM forma_pago) GROUP BY forma_de_pago
UNION ALL
SELECT 'relationships', 'tipo_de_documento', tipo_de_documento, count(*)
FROM landing_rows
WHERE tipo_de_documento NOT IN (SELECT tipo_de_documento FROM categoria_documento)
GROUP BY tipo_de_documento
