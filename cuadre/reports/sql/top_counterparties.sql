-- uses: commercial_documents, canonical_name
WITH amounts AS (
    SELECT *, base_neta / nullif(sum(base_neta) OVER (PARTITION BY periodo, categoria), 0) AS share
    FROM (SELECT periodo, categoria, nit_tercero, count(*) AS documents,
                 coalesce(sum(base_neta), 0) AS base_neta
          FROM commercial_documents
          GROUP BY ALL))
SELECT amounts.*, nombre,
       row_number() OVER (PARTITION BY periodo, categoria ORDER BY base_neta DESC, nit)::INT AS place
FROM amounts
JOIN canonical_name ON nit = nit_tercero
QUALIFY place <= 10
