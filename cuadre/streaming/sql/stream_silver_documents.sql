-- uses: silver_documents
SELECT * FROM silver_documents
