-- uses: align_months, commercial_documents
SELECT * EXCLUDE (nomina) FROM align_months SEMI JOIN commercial_documents USING (periodo)
