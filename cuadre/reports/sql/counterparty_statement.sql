-- uses: document_fact
SELECT cufe_cude, nit_tercero, row_number() OVER account AS line_no, fecha_emision, categoria,
       coalesce(total_neto, 0) * if(categoria = 'venta', 1, -1) AS amount,
       sum(amount) OVER account AS running_position
FROM document_fact
WHERE nit_tercero IS NOT NULL
WINDOW account AS (PARTITION BY nit_tercero ORDER BY fecha_emision, cufe_cude)
