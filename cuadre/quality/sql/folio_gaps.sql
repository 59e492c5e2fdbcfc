-- uses: silver_documents
SELECT nit_emisor, tipo_de_documento, prefijo, used + 1 AS gap_from,
       lead(used) OVER (PARTITION BY nit_emisor, tipo_de_documento, prefijo ORDER BY used) - 1
           AS gap_to,
       gap_to - used AS missing
FROM (SELECT *, try_cast(folio AS BIGINT) AS used
      FROM silver_documents
      WHERE grupo = 'Emitido' AND nit_emisor IS NOT NULL AND regexp_full_match(folio, '\d{1,18}'))
QUALIFY missing > 0
