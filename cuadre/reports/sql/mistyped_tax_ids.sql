-- uses: silver_classified
WITH ids AS (
    SELECT nit_tercero AS nit, count(*) AS documents, max(fecha_emision) AS last_date,
           ltrim(translate(regexp_replace(nit_tercero, '-\d *$', ''), ' .', ''), '0') AS plain_nit
    FROM silver_classified
    WHERE categoria IN ('venta', 'compra')
    GROUP BY nit_tercero)
SELECT ids.*, coalesce(plain.documents, 0) AS plain_documents
FROM ids
LEFT JOIN ids plain ON plain.nit = ids.plain_nit
WHERE ids.nit <> ids.plain_nit AND regexp_full_match(ids.plain_nit, '\d+')
