-- uses: incoming_rows
SELECT * FROM incoming_rows
