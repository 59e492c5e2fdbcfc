-- uses: incoming_rows
SELECT * EXCLUDE (periodo) FROM incoming_rows
