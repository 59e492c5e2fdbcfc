-- uses: silver_classified
SELECT cufe_cude, total, iva, signo, base_sin_iva, base_neta, iva_neto FROM silver_classified
