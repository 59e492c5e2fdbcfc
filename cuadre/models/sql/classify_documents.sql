-- uses: silver_classified
SELECT cufe_cude, grupo, tipo_de_documento, categoria, signo FROM silver_classified
