-- uses: type_documents
WITH versions AS (
    SELECT DISTINCT *, _fecha_carga[:19]::TIMESTAMP AS valid_from,
           [tipo_de_documento, fecha_emision::VARCHAR, nit_emisor, nit_receptor, forma_de_pago,
            iva::VARCHAR, total::VARCHAR, estado] AS tracked
    FROM type_documents),
linked AS (
    SELECT *, row_number() OVER trail AS position, lead(valid_from) OVER trail AS valid_to,
           coalesce(lag(tracked) OVER trail, tracked) AS earlier
    FROM versions
    WINDOW trail AS (PARTITION BY cufe_cude ORDER BY _fecha_carga, _archivo_origen))
SELECT cufe_cude, position::INT AS version_no, _archivo_origen, valid_from, valid_to,
       valid_to IS NULL AS is_current, fecha_emision, estado, total,
       list_filter(['tipo_de_documento', 'fecha_emision', 'nit_emisor', 'nit_receptor',
                    'forma_de_pago', 'iva', 'total', 'estado'],
                   lambda name, i: tracked[i] IS DISTINCT FROM earlier[i]) AS changed_columns
FROM linked
