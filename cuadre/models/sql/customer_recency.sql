-- uses: customer_activity, silver_documents
SELECT *, if(meses_sin_comprar < 3, 'Activo', 'Inactivo') AS estado_cliente
FROM (SELECT *,
             date_diff('month', ultimo_mes_compra, (SELECT max(periodo) FROM silver_documents))::INT
                 AS meses_sin_comprar
      FROM customer_activity)
