-- uses: commercial_documents
SELECT *, row_number() OVER (id ORDER BY documents DESC, nombre NULLS FIRST)::INT AS place,
       documents / sum(documents) OVER id AS share
FROM (SELECT nit_tercero AS nit, nombre_tercero AS nombre, count(*) AS documents,
             min(fecha_emision) AS first_date, max(fecha_emision) AS last_date
      FROM commercial_documents
      WHERE nit_tercero IS NOT NULL
      GROUP BY ALL)
WINDOW id AS (PARTITION BY nit)
QUALIFY count(*) OVER id > 1
