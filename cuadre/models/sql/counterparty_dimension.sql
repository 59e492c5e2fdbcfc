-- uses: canonical_name, counterparty_roles, customer_recency
SELECT * EXCLUDE (invoices)
FROM canonical_name
JOIN counterparty_roles USING (nit)
LEFT JOIN customer_recency USING (nit)
