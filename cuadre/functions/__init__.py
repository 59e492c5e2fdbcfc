"""Column expressions for money, dates, names, pseudonyms and document-level business rules."""
