SELECT count(*) AS row_count, 32 AS column_count FROM export_rows
