WITH marked AS (
    SELECT *,
           coalesce(tipo_de_documento IN ('Nomina Individual', 'Documento soporte con no obligados'),
                    false) AS person
    FROM bronze_rows)
SELECT tipo_de_documento, grupo, column_name, count(*) AS row_count,
       count(DISTINCT cufe_cude) AS documents, count(DISTINCT nit) AS persons
FROM (SELECT *, 'nit_emisor' AS column_name, nit_emisor AS nit FROM marked
      UNION ALL
      SELECT *, 'nit_receptor', nit_receptor FROM marked WHERE NOT person)
WHERE sha256('test-salt|' || nit)[:16] IN (SELECT nit_receptor FROM marked WHERE person)
GROUP BY ALL
