-- uses: silver_classified
SELECT cufe_cude, nit_emisor, fecha_emision, total, lag(cufe_cude) OVER alike AS previous_id,
       (fecha_emision - lag(fecha_emision) OVER alike)::INT AS days_apart,
       [prefijo, folio] IS NOT DISTINCT FROM lag([prefijo, folio]) OVER alike AS same_number
FROM silver_classified
WHERE categoria = 'compra' AND signo = 1 AND total > 0
  AND nit_emisor IS NOT NULL AND nit_receptor IS NOT NULL
WINDOW alike AS (PARTITION BY nit_emisor, nit_receptor, total ORDER BY fecha_emision, cufe_cude)
QUALIFY days_apart <= 7
