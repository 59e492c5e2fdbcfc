-- uses: typed_rows
SELECT * EXCLUDE (in_bronze, survives) FROM typed_rows WHERE in_bronze
