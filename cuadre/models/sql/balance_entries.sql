-- uses: silver_classified
SELECT periodo, categoria, estado, divisa, if(categoria = 'nomina', total, base_neta) AS amount,
       if(grupo = 'Emitido', nit_emisor, nit_receptor) AS nit_empresa
FROM silver_classified
WHERE categoria IN ('venta', 'compra', 'pago_prestadores', 'nomina')
