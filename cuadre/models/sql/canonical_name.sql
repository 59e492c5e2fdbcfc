-- uses: name_variants
SELECT nit, list(nombre ORDER BY documents DESC, nombre NULLS FIRST)[1] AS nombre,
       count(*) AS variantes_nombre
FROM name_variants
GROUP BY nit
