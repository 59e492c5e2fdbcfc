-- uses: both_sides_of_reload
WITH spellings AS (
    SELECT side, latest, if(grupo = 'Emitido', nit_receptor, nit_emisor) AS nit,
           if(grupo = 'Emitido', nombre_receptor, nombre_emisor) AS spelling, count(*) AS uses,
           max(periodo) FILTER (categoria = 'venta' AND tipo_de_documento = 'Factura electrónica')
               AS bought
    FROM (SELECT *, max(periodo) OVER (PARTITION BY side) AS latest FROM both_sides_of_reload)
    WHERE categoria IN ('venta', 'compra', 'pago_prestadores')
    GROUP BY ALL),
parties AS (
    SELECT side, nit, list(spelling ORDER BY uses DESC, spelling NULLS FIRST)[1] AS nombre,
           max(bought) AS ultimo,
           ['Activo', 'Inactivo'][1 + (date_diff('month', ultimo, latest) >= 3)::INT] AS estado
    FROM spellings
    WHERE nit IS NOT NULL
    GROUP BY side, nit, latest)
SELECT nit,
       CASE WHEN b.side IS NULL THEN 'insert' WHEN a.side IS NULL THEN 'delete' ELSE 'update' END
           AS change,
       b.nombre AS nombre_before, a.nombre AS nombre_after,
       b.ultimo AS ultimo_mes_compra_before, a.ultimo AS ultimo_mes_compra_after,
       b.estado AS estado_cliente_before, a.estado AS estado_cliente_after
FROM (FROM parties WHERE side = 'before') b
FULL JOIN (FROM parties WHERE side = 'after') a USING (nit)
WHERE change <> 'update' OR a.nombre IS DISTINCT FROM b.nombre
   OR a.ultimo IS DISTINCT FROM b.ultimo OR a.estado IS DISTINCT FROM b.estado
