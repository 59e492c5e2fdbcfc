-- uses: silver_classified
SELECT * FROM silver_classified WHERE categoria IN ('venta', 'compra', 'pago_prestadores')
