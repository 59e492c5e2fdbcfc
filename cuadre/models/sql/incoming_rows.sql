-- uses: add_period
SELECT * EXCLUDE (person) REPLACE (
           if(person, sha256('test-salt|' || coalesce(nit_receptor, 'nan'))[:16], nit_receptor)
               AS nit_receptor,
           if(person, sha256('test-salt|' || coalesce(nombre_receptor, 'nan'))[:16], nombre_receptor)
               AS nombre_receptor)
FROM (SELECT *,
             tipo_de_documento IN ('Nomina Individual', 'Documento soporte con no obligados') AS person
      FROM add_period)
