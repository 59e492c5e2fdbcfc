-- uses: silver_classified
SELECT cufe_cude, grupo, nit_tercero, nombre_tercero FROM silver_classified
