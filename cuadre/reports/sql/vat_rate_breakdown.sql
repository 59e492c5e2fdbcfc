-- uses: silver_classified
SELECT periodo, categoria, rate::INT AS rate_percent, count(*) AS documents,
       coalesce(sum(base_neta), 0) AS base_neta, coalesce(sum(iva_neto), 0) AS iva_neto
FROM silver_classified
LEFT JOIN range(101) rates(rate)
       ON sign(iva) * sign(base_sin_iva) >= 0 AND abs(iva) <= abs(base_sin_iva)
      AND 200 * abs(iva) >= (2 * rate - 1) * abs(base_sin_iva)
      AND 200 * abs(iva) < (2 * rate + 1) * abs(base_sin_iva)
WHERE categoria IN ('venta', 'compra')
GROUP BY ALL
