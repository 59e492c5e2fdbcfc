-- uses: silver_classified, document_report, counterparty_dimension, monthly_payroll
SELECT table_name, column_name, cufe_cude AS row_key, _archivo_origen
FROM (SELECT 'slv_documentos' AS table_name, 'total' AS column_name, cufe_cude
      FROM silver_classified WHERE total IS NULL
      UNION ALL
      SELECT 'slv_documentos_clasificados', 'categoria', cufe_cude
      FROM silver_classified WHERE categoria IS NULL
      UNION ALL
      SELECT 'fct_documentos', 'nit_tercero', cufe_cude FROM document_fact WHERE nit_tercero IS NULL
      UNION ALL
      SELECT 'fct_documentos', 'base_neta', cufe_cude FROM document_fact WHERE base_neta IS NULL
      UNION ALL
      SELECT 'rpt_documentos', 'tercero', cufe_cude FROM document_report WHERE tercero IS NULL
      UNION ALL
      SELECT 'rpt_documentos', 'estado_cliente', cufe_cude
      FROM document_report WHERE estado_cliente IS NULL)
JOIN silver_classified USING (cufe_cude)
UNION ALL
SELECT 'dim_tercero', 'nombre', nit, NULL FROM counterparty_dimension WHERE nombre IS NULL
UNION ALL
SELECT 'fct_nomina_mensual', 'total_nomina', periodo::VARCHAR, NULL
FROM monthly_payroll WHERE total_nomina IS NULL
