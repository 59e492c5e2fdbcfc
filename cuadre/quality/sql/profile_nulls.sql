-- uses: export_cells
SELECT column_name, count(*) - count(cell) AS nulls, nulls / count(*) AS null_share
FROM export_cells
GROUP BY column_name
HAVING nulls > 0
