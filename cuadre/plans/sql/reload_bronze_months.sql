-- uses: incoming_rows
SELECT * FROM bronze_rows ANTI JOIN incoming_rows USING (periodo)
UNION ALL BY NAME
SELECT * FROM incoming_rows
