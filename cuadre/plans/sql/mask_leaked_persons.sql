WITH hashed AS (
    SELECT *,
           coalesce(tipo_de_documento IN ('Nomina Individual', 'Documento soporte con no obligados'), false) AS is_person,
           [left(sha256('test-salt|' || coalesce(value, 'nan')), 16)
            FOR value IN [nit_emisor, nombre_emisor, nit_receptor, nombre_receptor]] AS masks
    FROM bronze_rows
), persons AS (
    SELECT nit_receptor FROM hashed WHERE is_person
), marked AS (
    SELECT *,
           nit_emisor IS NOT NULL AND masks[1] IN (FROM persons) AS issuer_leaks,
           NOT is_person AND nit_receptor IS NOT NULL AND masks[3] IN (FROM persons) AS recipient_leaks
    FROM hashed
)
SELECT * EXCLUDE (is_person, masks, issuer_leaks, recipient_leaks) REPLACE (
    if(issuer_leaks, masks[1], nit_emisor) AS nit_emisor,
    if(issuer_leaks, masks[2], nombre_emisor) AS nombre_emisor,
    if(recipient_leaks, masks[3], nit_receptor) AS nit_receptor,
    if(recipient_leaks, masks[4], nombre_receptor) AS nombre_receptor)
FROM marked
