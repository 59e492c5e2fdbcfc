-- uses: silver_classified
SELECT grupo, tipo_de_documento, count(*) AS documents, coalesce(sum(total), 0) AS total,
       min(fecha_emision) AS first_date, max(fecha_emision) AS last_date,
       min(cufe_cude) AS example_id,
       coalesce(tipo_de_documento IN (SELECT tipo_de_documento FROM categoria_documento), false)
           AS type_known
FROM silver_classified
WHERE categoria IS NULL
GROUP BY grupo, tipo_de_documento
