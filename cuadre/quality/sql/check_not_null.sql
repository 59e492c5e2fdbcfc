SELECT * FROM export_rows WHERE total IS NULL
