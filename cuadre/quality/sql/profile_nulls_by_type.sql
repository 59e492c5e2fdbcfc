-- uses: export_cells
SELECT kind AS tipo_de_documento, column_name, count(*) AS row_count,
       count(*) - count(cell) AS nulls, count(*) FILTER (regexp_full_match(cell, ' *')) AS blanks,
       nulls / row_count AS null_share, nulls = row_count AS always_null
FROM export_cells
GROUP BY kind, column_name
HAVING nulls + blanks > 0
