SELECT grupo, count(*) AS row_count FROM export_rows WHERE grupo IS NOT NULL GROUP BY grupo
