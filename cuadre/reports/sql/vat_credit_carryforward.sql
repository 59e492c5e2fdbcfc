-- uses: silver_classified
WITH RECURSIVE vat_months AS (
    SELECT *, row_number() OVER (PARTITION BY nit_empresa ORDER BY periodo) AS step
    FROM (SELECT if(grupo = 'Emitido', nit_emisor, nit_receptor) AS nit_empresa, periodo,
                 coalesce(sum(iva_neto) FILTER (categoria = 'venta'), 0) AS iva_generado,
                 coalesce(sum(iva_neto) FILTER (categoria = 'compra'), 0) AS iva_descontable
          FROM silver_classified
          WHERE categoria IN ('venta', 'compra')
          GROUP BY ALL)),
carried AS (
    SELECT *, 0::DECIMAL(38, 9) AS credit_in FROM vat_months WHERE step = 1
    UNION ALL
    SELECT m.*, greatest(c.credit_in + c.iva_descontable - c.iva_generado, 0)
    FROM carried c
    JOIN vat_months m ON m.nit_empresa IS NOT DISTINCT FROM c.nit_empresa AND m.step = c.step + 1)
SELECT * EXCLUDE (step),
       greatest(iva_generado - iva_descontable - credit_in, 0) AS payable,
       greatest(credit_in + iva_descontable - iva_generado, 0) AS credit_out
FROM carried
