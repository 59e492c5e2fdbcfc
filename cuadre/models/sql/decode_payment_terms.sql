-- uses: commercial_documents
SELECT forma_de_pago, cufe_cude,
       coalesce((SELECT terms.forma_pago FROM forma_pago terms WHERE codigo = forma_de_pago),
                'Sin dato') AS forma_pago
FROM commercial_documents
