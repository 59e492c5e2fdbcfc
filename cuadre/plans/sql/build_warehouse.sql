-- uses: calendar_dimension, document_report, monthly_payroll, monthly_balance
SELECT if(table_name ^@ 'slv', 'silver', 'gold') AS layer, table_name,
       if(table_name ^@ 'slv', 'view', 'table') AS kind, row_count,
       if(table_name ^@ 'dim', NULL, coalesce(amount, 0)) AS control_sum
FROM (SELECT 'slv_documentos' AS table_name, count(*) AS row_count, sum(total) AS amount
      FROM silver_documents
      UNION ALL SELECT 'slv_documentos_clasificados', count(*), sum(base_neta) FROM silver_classified
      UNION ALL SELECT 'dim_fecha', count(*), NULL FROM calendar_dimension
      UNION ALL SELECT 'dim_categoria', count(*), NULL FROM categoria_etiqueta
      UNION ALL SELECT 'dim_tercero', count(*), NULL FROM counterparty_dimension
      UNION ALL SELECT 'fct_documentos', count(*), sum(total_neto) FROM document_fact
      UNION ALL SELECT 'fct_nomina_mensual', count(*), sum(total_nomina) FROM monthly_payroll
      UNION ALL SELECT 'rpt_documentos', count(*), sum(ventas_netas) FROM document_report
      UNION ALL SELECT 'rpt_balance_mensual', count(*), sum(resultado) FROM monthly_balance)
