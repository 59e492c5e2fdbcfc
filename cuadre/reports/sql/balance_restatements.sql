-- uses: type_documents
WITH loads AS (SELECT DISTINCT _fecha_carga AS loaded FROM bronze_rows),
current_then AS (
    SELECT loaded, periodo,
           CASE WHEN categoria = 'venta' THEN signo * (total - iva)
                WHEN categoria IN ('compra', 'pago_prestadores') THEN signo * (iva - total)
                WHEN categoria = 'nomina' THEN -total END AS effect
    FROM loads
    JOIN type_documents ON _fecha_carga <= loaded
    LEFT JOIN categoria_documento USING (grupo, tipo_de_documento)
    QUALIFY row_number() OVER (PARTITION BY loaded, cufe_cude
                               ORDER BY _fecha_carga DESC, _archivo_origen DESC) = 1),
results AS (
    SELECT periodo, loaded AS _fecha_carga, coalesce(sum(effect), 0) AS resultado,
           resultado - lag(resultado, 1, 0) OVER (PARTITION BY periodo ORDER BY loaded) AS delta
    FROM loads
    JOIN (SELECT DISTINCT periodo FROM bronze_rows) ON true
    LEFT JOIN current_then USING (loaded, periodo)
    GROUP BY periodo, loaded)
SELECT *, row_number() OVER (PARTITION BY periodo ORDER BY _fecha_carga)::INT AS revision
FROM results
WHERE delta <> 0
